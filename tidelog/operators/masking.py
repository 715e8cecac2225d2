"""Replacing account numbers in log lines with stable tokens.

A token is a keyed hash (HMAC-SHA256) of the value: equal values have equal
tokens wherever they stand, and without the secret no list of accounts helps to
find one. Only the text between a value's quotes changes; the rest of the line
stays character for character.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidelog.functions import loglines

ACCOUNT_KEYS = ("8920", "CUACCT_CODE", "CUST_CODE", "TRDACCT")

# A string of a JSON text, and the string that it is the key of, if any. Strings
# are taken whole from the start, so a quote inside one is never a beginning.
_STRING = r'"((?:[^"\\]|\\.)*+)"'
_PAIR = re.compile(rf"{_STRING}(?:(\s*+:\s*+){_STRING})?+", re.DOTALL)


def token_maker(secret: str) -> Callable[[str], str]:
    """Values to tokens of 32 hexadecimal digits."""
    keyed = hmac.new(secret.encode(), digestmod=hashlib.sha256)

    def token(value: str) -> str:
        one = keyed.copy()
        one.update(value.encode("utf-8", "surrogatepass"))
        return one.hexdigest()[:32]

    return token


def mask_payload(payload: str, keys: frozenset[str], token: Callable[[str], str]) -> str:
    """A JSON object's text with the non-blank text values of ``keys`` replaced,
    at any depth."""
    plain = lambda text: json.loads(f'"{text}"', strict=False) if "\\" in text else text

    def replace(pair: re.Match) -> str:
        key, colon, value = pair.groups()
        if value is None or plain(key) not in keys or not plain(value).strip():
            return pair[0]
        return f'"{key}"{colon}"{token(plain(value))}"'

    return _PAIR.sub(replace, payload)


def mask_accounts(raw: DataFrame, secret: str, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Raw rows with the accounts in ``log`` masked. A line that holds ``{`` but
    no readable payload becomes null, since its accounts can't be located; null
    lines and lines without ``{`` stay."""
    if not secret:
        raise ValueError("masking needs a secret")
    wanted = frozenset(keys)

    @pandas_udf("string")
    def masked(log: pd.Series, header: pd.Series, payload: pd.Series) -> pd.Series:
        token = token_maker(secret)

        def line(text: str | None, length: float, found: str | None) -> str | None:
            if text is None or "{" not in text:
                return text
            if found is None:
                return None
            begin = text.index("{", int(length))
            return text[:begin] + mask_payload(found, wanted, token) + text[begin + len(found) :]

        return pd.Series([line(*row) for row in zip(log, header, payload)], dtype=object)

    header, payload = F.col("_header"), F.col("_payload")
    parsed = raw.withColumn("_header", loglines.header_text(F.col("log"))).withColumn("_payload", loglines.payload_text(F.col("log"), header))
    readable = F.when(loglines.payload_fields(payload).isNotNull(), payload)
    return parsed.withColumn("log", masked("log", F.length(header), readable)).select(*[F.col(f"`{c}`") for c in raw.columns])
