"""Personal data in texts, also where it is disguised: e-mail and IP addresses,
card and phone numbers, with their places in the text.

Every text is searched as it stands. Then transducers undo disguises: look-alike
characters, invisible ones, digits written as words, and ``(at)`` or ``dot`` for
the signs. What is found in the plain form is traced back to the characters of
the source, so it can be masked there. Texts without a disguise are searched once.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidelog.llm.arrow import map_column, texts

KINDS = ("email", "ip", "card", "phone")

# What an identifier looks like. Runs are taken whole, so time stays in
# proportion to the text; a run that is no address matches without its group.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "е": "e", "і": "i", "ј": "j", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "А": "A", "В": "B", "Е": "E", "З": "3", "І": "I", "Ј": "J", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "У": "Y", "Х": "X", "Ѕ": "S",
    "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
    "ı": "i", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", "․": ".", "。": ".", "。": ".", " ": " ", " ": " ", " ": " ",
}

# Digits as words, in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "zwo": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
AT_WORDS = ("at", "arroba", "arobase", "klammeraffe")
DOT_WORDS = ("dot", "punkt", "point", "punto")


class _Characters(dict):
    """Single characters in plain form, worked out when first met: listed
    look-alikes, digits of every script, and compatibility forms of one ASCII
    character such as full-width letters."""

    def __missing__(self, code: int) -> int:
        character = chr(code)
        plain = LOOKALIKES.get(character)
        if plain is None and code > 127:
            digit = unicodedata.decimal(character, None)
            plain = unicodedata.normalize("NFKC", character) if digit is None else str(digit)
        self[code] = ord(plain) if plain and len(plain) == 1 and plain.isascii() else code
        return self[code]


_CHARACTERS = _Characters()
_INVISIBLE = "­​‌‍⁠﻿"


def _any(words: Iterable[str]) -> str:
    return "|".join(sorted(words, key=len, reverse=True))


_DIGIT = rf"(?:{_any(DIGIT_WORDS)}|[0-9])"
_BRACKETED = r"\s*+[\[({{<]\s*+(?:{0})\s*+[\])}}>]\s*+"
_DOT_SIGN = rf"(?:{_BRACKETED.format(_any(DOT_WORDS))}|\s++(?:{_any(DOT_WORDS)})\s++)"
_LABEL = r"[a-z0-9-]++"
_DISGUISE = re.compile(
    # A run of digits, at least one of them a word, perhaps with dots in it.
    rf"(?P<digits>(?<![^\W_])(?:plus[\s-]++)?+(?=(?:[0-9][\s-]*+)*+[^\W\d_]){_DIGIT}(?:(?:{_DOT_SIGN}|[\s,-]*+){_DIGIT})++(?![^\W_]))"
    # Signs in brackets; ``at`` as a plain word only before a domain with a
    # disguised dot, which no article begins; ``dot`` only inside an address.
    rf"|(?P<at>{_BRACKETED.format(_any(AT_WORDS))}(?={_LABEL})"
    rf"|(?<=[a-z0-9])\s++(?:{_any(AT_WORDS)})\s++(?!(?:an?|the|this|that)\s)(?={_LABEL}{_DOT_SIGN}{_LABEL}))"
    rf"|(?P<dot>(?<=[a-z0-9]){_DOT_SIGN}(?=[a-z0-9]))"
    rf"|(?P<invisible>[{_INVISIBLE}]++)",
    re.IGNORECASE,
)
_SPELLED = re.compile(rf"{_any(DIGIT_WORDS)}|{_any(DOT_WORDS)}|[0-9]|plus", re.IGNORECASE)
_SIGNS = {word: sign for words, sign in ((AT_WORDS, "@"), (DOT_WORDS, "."), (["plus"], "+")) for word in words}
# What every disguise needs: an invisible character, a sign in brackets, or one of
# the words followed by a digit, a digit's name or, for a dot, anything.
_MARK = re.compile(rf"[{_INVISIBLE}]|[\[({{<]\s*+(?:{_any([*AT_WORDS, *DOT_WORDS])})\s*+[\])}}>]", re.IGNORECASE)
_WORDS = frozenset(DIGIT_WORDS)
_SPELLED_RUN = re.compile(rf"(?<![^\W_])(?:{_any(DIGIT_WORDS)})(?:[\s,-]++{_DIGIT}){{2}}|[0-9][\s,-]++(?:{_any(DIGIT_WORDS)})(?![^\W_])", re.IGNORECASE)


def has_disguise(text: str) -> bool:
    """Whether the text may hold a disguise; says no quickly for most texts."""
    if _MARK.search(text):
        return True
    words = set(text.lower().split())
    return not words.isdisjoint(DOT_WORDS) or (not words.isdisjoint(_WORDS) and bool(_SPELLED_RUN.search(text)))


def luhn(digits: str) -> bool:
    values = [int(d) for d in digits]
    return (sum(values[-1::-2]) + sum(sum(divmod(2 * v, 10)) for v in values[-2::-2])) % 10 == 0


def identifiers(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start, end, kind)`` of what the text holds as it stands: leftmost
    matches of each kind that don't overlap; one that fails its test is dropped."""
    if "@" in text:
        yield from ((*m.span(), 0) for m in _EMAIL.finditer(text) if m[1])
    if "." in text:
        yield from ((*m.span(), 1) for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split(".")))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield *m.span(), 2
    if "+" in text:
        yield from ((*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15)


def undisguised(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text in plain form, with the places where a copied or rewritten part
    begins: in the plain form and in the source. None if nothing is disguised."""
    plain = text if text.isascii() else text.translate(_CHARACTERS)
    pieces, there, here, at, size = [], [0], [0], 0, 0
    if has_disguise(plain):
        for m in _DISGUISE.finditer(plain):
            new = {"at": "@", "dot": ".", "invisible": ""}.get(m.lastgroup)
            if new is None:
                spelled = [w.lower() for w in _SPELLED.findall(m[0])]
                if len(spelled) < 3:
                    continue
                new = "".join(DIGIT_WORDS.get(w) or _SIGNS.get(w, w) for w in spelled)
            pieces += [plain[at : m.start()], new]
            size += m.start() - at
            there += [size, size + len(new)]
            here += [m.start(), m.end()]
            size, at = size + len(new), m.end()
    if not pieces and plain == text:
        return None
    return "".join([*pieces, plain[at:]]), there, here


def find_private(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Identifiers that stand in the text, and those that only its plain form
    shows and that meet none of the first of their kind, each as ``(start, end, kind)`` in the source's characters."""
    base = sorted(identifiers(text))
    found = undisguised(text)
    if found is None:
        return base, []
    plain, there, here = found

    def source(place: int, end: bool) -> int:
        """A place inside a rewritten part stands for the part's edge."""
        i = bisect_right(there, place - end) - 1
        if i % 2 == 0:
            return here[i] + place - there[i]
        return here[i + 1] if end else here[i]

    hidden = {(source(start, False), source(end, True), kind) for start, end, kind in identifiers(plain)}
    known = [[(a, b) for a, b, k in base if k == kind] for kind in range(len(KINDS))]
    return base, sorted(span for span in hidden if not _overlaps(span, known[span[2]]))


def _overlaps(span: tuple[int, int, int], spans: list[tuple[int, int]]) -> bool:
    """Whether one of the spans, which are sorted and apart, meets this one."""
    i = bisect_left(spans, (span[1], 0)) - 1
    return i >= 0 and spans[i][1] > span[0]


def mark_private(documents: DataFrame, text_column: str = "text", keep: bool = True) -> DataFrame:
    """``documents`` with ``found``, the identifiers of each text in order of
    their start, then kind: ``start`` and ``end`` (exclusive) in code points,
    ``kind`` and whether it was ``disguised``. A null text has none. A column
    ``found`` is replaced; without ``keep`` the text isn't carried along."""

    def prepare():
        def run(column: pa.Array) -> list:
            rows = []
            for text in texts(column):
                base, hidden = find_private(text)
                rows.append(sorted([(*s, False) for s in base] + [(*s, True) for s in hidden]))
            flat = [span for row in rows for span in row]
            start, end, kind, disguised = zip(*flat) if flat else ((), (), (), ())
            spans = pa.StructArray.from_arrays(
                [pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array([KINDS[k] for k in kind], pa.string()), pa.array(disguised, pa.bool_())],
                ["start", "end", "kind", "disguised"])
            offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), spans)]

        return run

    return map_column(documents, text_column, prepare, "found array<struct<start: long, end: long, kind: string, disguised: boolean>>", keep)
