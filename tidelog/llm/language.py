"""Language identification in two steps: first the family, then the language.

Related languages share most of their letter sequences, so one classifier for
all of them spends its weights on telling families apart. Here linear support
vector machines first vote on the family; inside it, one machine for each pair of
languages was trained on these two alone and sees only what separates them.

Features are the letter sequences of a whole text, hashed: log counts of the
three-byte strings, scaled to length one.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.arrow import map_column, pieces, raw_bytes, texts

UNKNOWN = "und"
BINS = 4096
PORTION = 1 << 20  # bytes turned into features at a time
PER_LANGUAGE = 800  # training texts of each language, about; the bound of what is collected
# Families of common languages. Others form families of their own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "sk": "slavic", "bg": "slavic",
}

_LETTER = re.compile(r"[^\W\d_]")
_PLAIN = np.arange(256, dtype=np.uint8)  # ASCII other than letters is a space, A-Z are a-z
_PLAIN[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)]


def features(column: pa.Array) -> np.ndarray:
    """A row of ``BINS`` features for each text."""
    data, offsets = raw_bytes(column)
    counts = np.zeros((len(column), BINS), np.float32)
    for text, ends, row, _ in pieces(data, offsets, PORTION, 2):
        text = _PLAIN[text].astype(np.uint32)
        if len(text) < 3:
            continue
        code = text[:-2] << 16 | text[1:-1] << 8 | text[2:]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
        part = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        inside = part[:-2] == part[2:]  # strings don't run on into the next text
        cells = part[:-2][inside] * BINS + code[inside]
        np.add.at(counts, row, np.bincount(cells, minlength=len(ends) * BINS).reshape(-1, BINS))
    np.log1p(counts, out=counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1), 1e-9)[:, None]


def train(x: np.ndarray, positive: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine: weights, then the offset. Descent on
    the squared hinge loss with momentum; both classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + 0.2 * (x.T @ (share * y * short)) - 0.2 * penalty * ahead
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w


class Vote:
    """One machine for each pair of classes; the class with most votes wins,
    on a tie the one with the larger margins."""

    def __init__(self, x: np.ndarray, names: np.ndarray):
        self.names = sorted(set(names.tolist()))
        self.pairs = list(combinations(range(len(self.names)), 2))
        machines = []
        for a, b in self.pairs:
            both = np.isin(names, [self.names[a], self.names[b]])
            machines.append(train(x[both], names[both] == self.names[a]))
        self.weights = np.array(machines, np.float32).reshape(len(self.pairs), x.shape[1] + 1).T

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the winner's index and its weakest margin as a value
        from 0 to 1."""
        votes, weakest = np.zeros((2, len(x), len(self.names)))
        weakest += 1
        if self.pairs:
            sure = 1 / (1 + np.exp(-4 * (x @ self.weights[:-1] + self.weights[-1])))
            for (a, b), p in zip(self.pairs, sure.T):
                for side, q in ((a, p), (b, 1 - p)):
                    votes[:, side] += (q > 0.5) + q / 1000
                    weakest[:, side] = np.minimum(weakest[:, side], q)
        best = votes.argmax(axis=1)
        return best, weakest[np.arange(len(x)), best]


class LanguageModel:
    def __init__(self, x: np.ndarray, languages: np.ndarray, families: Mapping[str, str]):
        family = np.array([families.get(name, name) for name in languages])
        self.families = Vote(x, family) if len(x) else None
        self.within = {name: Vote(x[family == name], languages[family == name]) for name in set(family.tolist())}

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        names, score = [UNKNOWN] * len(column), np.zeros(len(column))
        known = np.flatnonzero([bool(_LETTER.search(t)) for t in texts(column)])
        if self.families is None or not len(known):
            return names, score
        x = features(column.take(pa.array(known)))
        best, sure = self.families(x)
        for i, family in enumerate(self.families.names):
            rows = np.flatnonzero(best == i)
            if len(rows):
                vote = self.within[family]
                language, margin = vote(x[rows])
                score[known[rows]] = np.minimum(sure[rows], margin)
                for row, name in zip(known[rows].tolist(), language.tolist()):
                    names[row] = vote.names[name]
        return names, score


def fit_languages(
    labelled: DataFrame, order: Column, text_column: str = "text", language_column: str = "lang",
    per_language: int = PER_LANGUAGE, families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language in
    ``labelled``: those with the smallest hashes of ``order``, so the choice
    doesn't depend on how rows lie. Rows without a language or without text
    teach nothing. The features of this bounded sample come to the driver."""
    rows = labelled.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{language_column}`").alias("name"), F.xxhash64(order).alias("draw"))
    rows = rows.where("name is not null and text is not null")
    counts = {name: n for name, n in rows.groupBy("name").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, BINS), np.float32), np.array([], str), families)
    below = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, int((min(1.0, per_language / n) - 0.5) * 2 * (2**63 - 1024)))])
    sample = rows.where(F.col("draw") <= below[F.col("name")]).select("text", "name")

    def prepare():
        def run(column: pa.Array) -> list:
            x = features(column)
            row, bin_ = np.nonzero(x)
            offsets = pa.array(np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32))
            return [pa.ListArray.from_arrays(offsets, pa.array(bin_.astype(np.int16))), pa.ListArray.from_arrays(offsets, pa.array(x[row, bin_]))]

        return run

    found = map_column(sample, "text", prepare, "bins array<short>, amounts array<float>", keep=False).toArrow()
    x = np.zeros((len(found), BINS), np.float32)
    if len(found):
        size = found["bins"].combine_chunks().value_lengths().to_numpy()
        x[np.repeat(np.arange(len(found)), size), found["bins"].combine_chunks().flatten().to_numpy()] = found["amounts"].combine_chunks().flatten().to_numpy()
    names = np.array(found["name"].to_pylist(), str)
    order_ = np.lexsort((*x[:, :8].T, names))  # rows arrive in any order
    return LanguageModel(x[order_], names[order_], families)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text", keep: bool = True) -> DataFrame:
    """``documents`` with ``lang_pred``, one of the learned languages, and
    ``score`` from 0 to 1. A null text and one without letters are ``und``
    with score 0, and so is every text if nothing was learned. Columns with
    these names are replaced; without ``keep`` the text isn't carried along."""

    def prepare():
        def run(column: pa.Array) -> list:
            parts = [model.predict(column.slice(i, 1000)) for i in range(0, len(column), 1000)]
            return [pa.array([name for names, _ in parts for name in names]), pa.array(np.concatenate([score for _, score in parts]))]

        return run

    return map_column(documents, text_column, prepare, "lang_pred string, score double", keep)
