"""Token counts of a byte-level BPE tokenizer, without encoding most words.

A text is cut into pre-tokens, and no merge crosses their bounds. Once, before
the job, every string of the vocabulary is encoded alone; those that come out
as one token count as one wherever they are a pre-token. Only other pre-tokens
go through the merges, each once as long as the task remembers it.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidelog.llm.arrow import map_column, portions, raw_bytes, texts

# How byte-level BPE cuts a text: contractions, then runs of letters, digits
# and other signs with the space before them, then white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same cuts for ASCII texts, which the standard library's patterns find faster.
ASCII_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
REMEMBERED = 300_000  # pre-tokens that a task remembers at a time


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that are proved to be one pre-token and to
    encode alone as one token."""
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size(with_added_tokens=False))], skip_special_tokens=False)
    strings = [s for s in dict.fromkeys(strings) if s and "�" not in s and regex.fullmatch(PRE_TOKEN, s)]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e.ids) == 1]


class TokenCounter:
    """Counts tokens as the tokenizer does, special strings included."""

    def __init__(self, definition: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)
        added = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")
        self.any_words = regex.compile(PRE_TOKEN).findall
        self.ascii_words = re.compile(ASCII_PRE_TOKEN, re.ASCII).findall

    def words(self, text: str) -> list[str]:
        """The text's pre-tokens."""
        return self.ascii_words(text) if text.isascii() else self.any_words(text)

    def merged(self, words: list[str]) -> list[int]:
        """The number of tokens of each pre-token. They are encoded as one list,
        whose tokens name their pre-token."""
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.bincount(encoded.word_ids, minlength=len(words)).tolist()

    def count(self, run: list[str]) -> list[int]:
        cut = []
        for text in run:
            parts = self.added.split(text)
            words = self.words(parts[0]) if len(parts) == 1 else [w for part in parts for w in self.words(part)]
            cut.append((words, len(parts) - 1))
        distinct = set().union(*(words for words, _ in cut))
        new = list(distinct.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED + len(self.whole):
            self.known = dict(self.whole)
            new = list(distinct.difference(self.known))
        if new:
            self.known.update(zip(new, self.merged(new)))
        return [sum(map(self.known.__getitem__, words)) + special for words, special in cut]


def count_tokens(documents: DataFrame, tokenizer_file: str, text_column: str = "text", keep: bool = True) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the text, as
    the tokenizer in ``tokenizer_file`` (byte-level BPE, JSON) counts them
    without adding special tokens. A null text counts as empty and has no
    tokens. Columns with these names are replaced; without ``keep`` the text
    isn't carried along. The file is read here, not by the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = json.loads(definition)
    cut = kind["pre_tokenizer"] or {}
    plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in kind["added_tokens"])
    if kind["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"] or not plain:
        raise ValueError("the tokenizer must be byte-level BPE with the usual cuts and no normalizer")
    whole = whole_tokens(Tokenizer.from_str(definition))

    def prepare():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        counter = TokenCounter(definition, whole)

        def run(column: pa.Array) -> list:
            _, offsets = raw_bytes(column)
            counts = [n for some in portions(texts(column)) for n in counter.count(some)]
            return [pa.array(np.diff(offsets)), pa.array(counts, pa.int64())]

        return run

    return map_column(documents, text_column, prepare, "n_bytes long, n_tokens long", keep)
