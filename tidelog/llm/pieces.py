"""SentencePiece encoding and decoding with a streaming Viterbi pass.

The pass keeps, for every position of a window, the piece that ends there on
the best path. For a BPE model that piece is unique: it is the one that merges
would leave next to the piece before it, so following the back pointers gives
exactly the merged result. For a unigram model it is the piece with the best
total score, kept in single precision as the library does, the longest on a tie. No piece is longer than the longest of the vocabulary, so only
that many back pointers can still be followed. When they all lead to one
boundary, everything before it is final: its ids are committed and the window
moves on. Memory therefore doesn't grow with the text.

Where the vocabulary has no piece that goes on over a space, or from a letter
to a sign, all paths meet at every word's bounds; a BPE model encodes words alone
then, and the task remembers them. It needs pieces for single bytes, since unknown
letters in a row are one id. Rounded totals depend on all text before, so a unigram
model always encodes whole texts.
"""

from __future__ import annotations

import functools
import math
import re
from array import array
from collections.abc import Iterator
from ctypes import c_float

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidelog.llm.arrow import map_column, texts

SPACE = "▁"  # stands for a space in pieces
REMEMBERED = 100_000  # words that a task remembers at a time, and as many older ones
HEAD = 5  # first letters of a word
_NEVER = 1 << 60


class PieceCodec:
    def __init__(self, model: bytes):
        self.model = m = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = m.get_piece_size()
        self.names = [m.id_to_piece(i) for i in range(size)]
        usable = [i for i in range(size) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.ids = {self.names[i]: i for i in usable}
        self.score = [m.get_score(i) for i in range(size)]
        self.worst = c_float(min(self.score) - 10).value  # of a letter that no piece has
        self.longest = max(map(len, self.ids), default=1)
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(size) if m.is_byte(i)}
        self.raw = [bytes([int(n[3:5], 16)]) if m.is_byte(i) else b"" if m.is_control(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(self.names)]
        self.by_merges = b"\x18\x02" in self._trainer(model)
        self.alone = self.by_merges and bool(self.bytes) and not any(SPACE in n.lstrip(SPACE) for n in self.ids)
        self.words = re.compile("{0}*(?:[{1}]+|[^{1}{0}]+)|{0}+".format(SPACE, re.escape(self._company()))).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # what was known before that
        self.heads: dict[str, tuple] = {}  # the pass over the first letters of words
        self.fits: dict[int, bool] = {}
        if self.by_merges:
            self.left, self.right = {}, {}
            for name, i in list(self.ids.items()):
                self._spines(name, i)

    @staticmethod
    def _trainer(model: bytes) -> bytes:
        """The trainer settings of the model file: field 2 of the message."""
        at = 0
        while at < len(model):
            tag, at = _varint(model, at)
            size, at = _varint(model, at)
            if tag == 2 << 3 | 2:
                return _fields(model[at : at + size], 3)
            at += size
        return b""

    def _company(self) -> str:
        """The largest set of letters that pieces join only with one another.
        All paths meet where a text enters or leaves such letters."""
        with_: dict[str, str] = {}

        def head(letter: str) -> str:
            while with_.setdefault(letter, letter) != letter:
                letter = with_[letter]
            return letter

        for name in self.ids:
            name = name.replace(SPACE, "")
            for letter in name[1:]:
                with_[head(letter)] = head(name[0])
        groups: dict[str, str] = {}
        for letter in with_:
            groups[head(letter)] = groups.get(head(letter), "") + letter
        return max(groups.values(), key=len, default="a")

    def _spines(self, name: str, ident: int) -> None:
        """How merges build a piece: for the symbols at its left and right
        edge, each with the score of the merge that takes it up. A piece that
        merges never build is no candidate."""
        parts, left, right = list(name), [], []
        edge = [parts[0], parts[-1]]
        while len(parts) > 1:
            joined = [(self.score[self.ids[a + b]], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not joined:
                del self.ids[name]
                return
            score, i = max(joined)
            i = -i
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                left.append((edge[0], -score))
                edge[0] = parts[0]
            if i == len(parts) - 1:
                right.append((edge[1], -score))
                edge[1] = parts[-1]
        self.left[ident] = [*left, (name, _NEVER)]
        self.right[ident] = [*right, (name, _NEVER)]

    def _fit(self, a: int, b: int) -> bool:
        """Whether merges leave pieces ``a`` and ``b`` side by side: at no time
        do the symbols at their common edge merge before they are taken up."""
        right, left, i, j, fit = self.right[a], self.left[b], 0, 0, True
        while True:
            (x, until_x), (y, until_y) = right[i], left[j]
            both = self.ids.get(x + y)
            if both is not None and -self.score[both] < until_x and -self.score[both] <= until_y:
                fit = False
                break
            if until_x == until_y == _NEVER:
                break
            if until_x <= until_y:
                i += 1
            else:
                j += 1
        if len(self.fits) > 2 * REMEMBERED:
            self.fits.clear()
        self.fits[a << 32 | b] = fit
        return fit

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a normalized text, committed as soon as they are final."""
        longest, go_on = self.longest, self._by_merges if self.by_merges else self._by_scores
        # By position from base: the piece that ends there (-1: an unknown
        # letter, -2: none), its length, and for a unigram model the path's score.
        base, last, step, total = 0, [-2], [0], [0.0]
        while base + len(last) <= len(text):
            go_on(text, base, min(len(text), base + max(8 * longest, len(last))), last, step, total)
            if len(last) > 8 * longest:
                # Positions that a later piece can still start from, followed back until they meet.
                alive = set(range(len(last) - longest, len(last)))
                while len(alive) > 1:
                    far = max(alive)
                    alive.remove(far)
                    alive.add(far - step[far])
                meet = alive.pop()
                if meet:
                    yield from self._trace(text, base, last, step, meet)
                    base += meet
                    last, step, total = last[meet:], step[meet:], total[meet:]
        yield from self._trace(text, base, last, step, len(last) - 1)

    def _by_merges(self, text: str, base: int, until: int, last: list[int], step: list[int], total: list[float] | None = None) -> None:
        """Go on with the pass to position ``until`` with a BPE model."""
        find, fits, longest = self.ids.get, self.fits.get, self.longest
        for end in range(base + len(last), until + 1):
            for start in range(end - 1, max(base, end - longest) - 1, -1):
                piece = find(text[start:end])
                if piece is not None:
                    before = last[start - base]
                    if before < 0 or (fit := fits(before << 32 | piece)) or fit is None and self._fit(before, piece):
                        last.append(piece)
                        step.append(end - start)
                        break
            else:
                last.append(-1)
                step.append(1)

    def _by_scores(self, text: str, base: int, until: int, last: list[int], step: list[int], total: list[float]) -> None:
        """Go on with the pass to position ``until`` with a unigram model."""
        find, score, longest = self.ids.get, self.score, self.longest
        for end in range(base + len(last), until + 1):
            best, length, at, top = -1, 1, end - base, -math.inf
            for size in range(min(longest, at), 0, -1):
                piece = find(text[end - size : end])
                if piece is not None:
                    path = c_float(total[at - size] + score[piece]).value
                    if path > top:
                        best, length, top = piece, size, path
            unknown = c_float(total[-1] + self.worst).value
            if text[end - 1] not in self.ids and unknown > top:
                best, length, top = -1, 1, unknown
            total.append(top)
            last.append(best)
            step.append(length)

    def _trace(self, text: str, base: int, last: list[int], step: list[int], at: int) -> list[int]:
        found: list[int] = []
        while at > 0:
            if last[at] >= 0:
                found.append(last[at])
            elif self.bytes:
                found.extend(self.bytes[b] for b in reversed(text[base + at - 1].encode()))
            elif last[at - 1] != -1:  # unknown letters in a row are one id
                found.append(self.model.unk_id())
            at -= step[at]
        return found[::-1]

    def _word(self, word: str) -> bytes:
        """The ids of a word that isn't among the latest. Words with the same
        first letters share the pass over them."""
        ids = self.older.get(word)
        if ids is None:
            if len(word) > 8 * self.longest:
                ids = array("i", self.stream(word)).tobytes()
            else:
                last, step = map(list, self._head(word[:HEAD]))
                self._by_merges(word, 0, len(word), last, step)
                ids = array("i", self._trace(word, 0, last, step, len(word))).tobytes()
        if len(self.known) >= REMEMBERED:
            self.older = self.known.copy()
            self.known.clear()
        self.known[word] = ids
        return ids

    def _head(self, letters: str) -> tuple[tuple[int, ...], tuple[int, ...]]:
        found = self.heads.get(letters)
        if found is None:
            last, step = [-2], [0]
            self._by_merges(letters, 0, len(letters), last, step)
            if len(self.heads) >= REMEMBERED:
                self.heads.clear()
            found = self.heads[letters] = tuple(last), tuple(step)
        return found

    def forget(self) -> None:
        self.known.clear()
        self.older.clear()
        self.heads.clear()
        self.fits.clear()

    def encode(self, text: str) -> np.ndarray:
        text = self.model.normalize(text)
        if not self.alone:
            return np.fromiter(self.stream(text), np.int32)
        known = self.known
        return np.frombuffer(b"".join([known.get(w) or self._word(w) for w in self.words(text)]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids. The space that encoding puts before a text goes."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        shift, at = shift + 7, at + 1
        if data[at - 1] < 128:
            return value, at


def _fields(data: bytes, number: int) -> bytes:
    """The plain-number fields with this number of a message, as bytes."""
    at, found = 0, b""
    while at < len(data):
        begin = at
        tag, at = _varint(data, at)
        kind = tag & 7
        if kind == 0:
            _, at = _varint(data, at)
        elif kind == 2:
            size, at = _varint(data, at)
            at += size
        else:
            at += 8 if kind == 1 else 4
        if tag >> 3 == number and kind == 0:
            found += data[begin:at]
    return found


def encode_texts(documents: DataFrame, model_file: str, text_column: str = "text", keep: bool = True) -> DataFrame:
    """``documents`` with ``token_ids`` (as the SentencePiece model encodes the
    text, without begin and end marks), ``n_tokens`` and ``round_trip``
    (whether the ids decode to exactly this text). A null text counts as empty
    and has no ids. Columns with these names are replaced; without ``keep``
    the text isn't carried along. The model is read here, not by the tasks."""
    with open(model_file, "rb") as file:
        model = file.read()

    def prepare():
        codec = _codec(model)

        def run(column: pa.Array) -> list:
            found, same = [], []
            for text in texts(column):
                found.append(codec.encode(text))
                same.append(codec.decode(found[-1]) == text)
            counts = np.array([len(ids) for ids in found], np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))), pa.array(counts), pa.array(same)]

        return run

    return map_column(documents, text_column, prepare, "token_ids array<int>, n_tokens long, round_trip boolean", keep,
                      finish=lambda: _codec(model).forget())


def decode_ids(encoded: DataFrame, model_file: str, ids_column: str = "token_ids", keep: bool = True) -> DataFrame:
    """``encoded`` with ``decoded``: the text of the ids (null ids: empty)."""
    with open(model_file, "rb") as file:
        model = file.read()

    def prepare():
        codec = _codec(model)
        return lambda column: [pa.array([codec.decode(np.array(ids or [], np.int32)) for ids in column.to_pylist()], pa.string())]

    return map_column(encoded, ids_column, prepare, "decoded string", keep)


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One for each worker process, which outlives its tasks: they share the
    vocabulary, and each forgets its words at its end."""
    return PieceCodec(model)
