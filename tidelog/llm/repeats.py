"""Removal of long byte strings that already stand earlier in the corpus.

The corpus is parsed into phrases (``phrases.py``) and sorted in the way a
suffix array is built from a prefix-free parse, but only as deep as a match
needs:

1. The parse: all phrases are sorted by context, content and place. A phrase
   whose content already stands earlier is a repeat as a whole, so its text is
   never looked at again. A phrase that shares its context with no other one
   holds no repeat.
2. The dictionary: of the rest, the first copy of each distinct phrase, the
   suffixes are sorted by their bytes among phrases with the same context. Of
   equal ones, all but the first in corpus order are repeats.
3. Both give spans, which are cut out of the documents.

Only fixed-size phrase records and the few phrases in doubt are sorted, not
the text. Copies that one portion of a task holds are settled there, so a
group of copies sends one record for each portion and not for each copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.llm.arrow import pieces, raw_bytes, returning_memory
from tidelog.llm.phrases import GRAM, Spans, gram_hashes, phrases

PORTION = 1 << 20  # bytes that a task parses at a time
_SPREAD = np.int64(0x5851F42D4C957F2D)
_COUNT, _START, _TAG = 7, 31, 25  # bits of a place: windows, start in the text, tag

_PHRASES = "id long, place long, context long, phrase long"
_FOUND = "id long, place long, context long, n long"
_DOUBTS = "id long, place long, context long, n long, bytes binary"


def _place(tag, start, count):
    return (tag.astype(np.int64) << (_START + _COUNT)) | (start << _COUNT) | count


def _new(last: tuple, *columns: np.ndarray) -> np.ndarray:
    """Which rows of sorted columns differ from the row before; ``last`` is the
    one before the first. Equal rows come from copies of one document."""
    return np.logical_or.reduce([np.concatenate([[c[0] != x], c[1:] != c[:-1]]) for x, c in zip(last, columns)])


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def _parse(length: int):
    """Documents to phrases. Later copies within a portion become spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw_bytes(batch["text"])
            ids, tags = batch["id"].to_numpy(), batch["tag"].to_numpy()
            for text, ends, row, begin in pieces(data, offsets, PORTION, length - 1):
                found = phrases(text, ends, length)
                part = np.searchsorted(ends, found["start"], "right")
                start = found["start"] - np.concatenate([[0], ends[:-1]])[part] + begin[part]
                ident, tag, count = ids[row[part]], tags[row[part]], found["count"]
                context, phrase, place = found["context"], found["phrase"], _place(tag, start, count)
                order = np.lexsort((place, ident, phrase, context))
                ident, tag, start, count, context, phrase, place = (x[order] for x in (ident, tag, start, count, context, phrase, place))
                if len(order):
                    new = _new((None,) * 4, context, phrase, ident, place)
                    ident, tag, start, count, context, phrase, place = (x[new] for x in (ident, tag, start, count, context, phrase, place))
                again = np.zeros(len(place), bool)
                again[1:] = (context[1:] == context[:-1]) & (phrase[1:] == phrase[:-1])
                yield _batch(id=ident[~again], place=place[~again], context=context[~again], phrase=phrase[~again])
                if again.any():
                    yield _sure(ident[again], tag[again], start[again], count[again], "phrase")

    return run


def _sure(ident, tag, start, count, length_name: str, **more) -> pa.RecordBatch:
    """Spans of windows that are repeats: adjoining ones as one, with no
    windows in their place and their number in a column of its own. They get
    any context, to be dealt out evenly."""
    order = np.lexsort((start, tag, ident))
    ident, tag, start, count = ident[order], tag[order], start[order], count[order]
    joined = (ident[1:] == ident[:-1]) & (tag[1:] == tag[:-1]) & (start[1:] == start[:-1] + count[:-1])
    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    total = np.add.reduceat(count, first)
    ident, place = ident[first], _place(tag[first], start[first], 0)
    return _batch(id=ident, place=place, context=(ident ^ place) * _SPREAD, **{length_name: total}, **more)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases in order of context, content and place to spans: repeats, and
    first copies in doubt because another phrase has their context. The
    first phrase of a context waits until a second one shows up."""
    last, before, waiting = (None, None), (None,) * 4, None
    for batch in batches:
        if not len(batch):
            continue
        ident, place, context, phrase = (batch[c].to_numpy() for c in ("id", "place", "context", "phrase"))
        new = _new(before, context, phrase, ident, place)
        before = context[-1], phrase[-1], ident[-1], place[-1]
        ident, place, context, phrase = (x[new] for x in (ident, place, context, phrase))
        sure = (place & ((1 << _COUNT) - 1)) == 0
        if sure.any():
            yield _batch(id=ident[sure], place=place[sure], context=context[sure], n=phrase[sure])
            ident, place, context, phrase = (x[~sure] for x in (ident, place, context, phrase))
        if not len(ident):
            continue
        other = np.concatenate([[context[0] != last[0]], context[1:] != context[:-1]])
        new = other | np.concatenate([[phrase[0] != last[1]], phrase[1:] != phrase[:-1]])
        last = context[-1], phrase[-1]
        again, first = ~new, np.flatnonzero(new)
        if again.any():
            tag, start, count = place[again] >> (_START + _COUNT), (place[again] >> _COUNT) & ((1 << _START) - 1), place[again] & ((1 << _COUNT) - 1)
            yield _sure(ident[again], tag, start, count, "n")
        if not len(first):
            continue
        shared = ~other[first]
        if waiting is not None and shared[0]:
            yield waiting
        followed = np.concatenate([shared[1:], [False]])
        doubt = first[shared | followed]
        if len(doubt):
            yield _batch(id=ident[doubt], place=place[doubt], context=context[doubt], n=np.zeros(len(doubt), np.int64))
        i = first[-1:]
        waiting = None if shared[-1] else _batch(id=ident[i], place=place[i], context=context[i], n=np.zeros(1, np.int64))


def _read_spans(column: pa.Array) -> tuple[np.ndarray, ...]:
    """A column of lists of spans: bounds of each row's list, then start,
    windows, context and whether the span is a repeat for sure."""
    bounds = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    flat = column.flatten()
    place, context, n = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
    count = place & ((1 << _COUNT) - 1)
    return bounds, (place >> _COUNT) & ((1 << _START) - 1), np.where(n > 0, n, count), context, n > 0


def _quote(length: int):
    """Documents with their spans to phrases in doubt with their bytes;
    repeats pass through, adjoining ones as one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, tags = batch["id"].to_numpy(), batch["tag"].to_numpy()
            order = np.lexsort((tags, ids))
            once = order[_new((None, None), ids[order], tags[order])]
            if len(once) < len(batch):
                batch = batch.take(pa.array(once))
            data, offsets = raw_bytes(batch["text"])
            bounds, start, count, context, sure = _read_spans(batch["spans"])
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            ids, tags = batch["id"].to_numpy()[row], batch["tag"].to_numpy()[row].astype(np.int64)
            if sure.any():
                n = _sure(ids[sure], tags[sure], start[sure], count[sure], "n")
                yield n.append_column("bytes", pa.nulls(len(n), pa.binary()))
            at = offsets[row] + start
            doubt = np.flatnonzero(~sure)
            for some in np.array_split(doubt, len(doubt) // 20_000 + 1):
                if len(some):
                    quoted = [data[a:b].tobytes() for a, b in zip(at[some].tolist(), (at + count + length - 1)[some].tolist())]
                    yield _batch(id=ids[some], place=_place(tags[some], start[some], count[some]), context=context[some], n=np.zeros(len(some), np.int64), bytes=pa.array(quoted, pa.binary()))

    return run


def _compare(length: int):
    """Phrases in doubt, in order of context and place, to the windows that
    an earlier phrase of the same context has. The suffixes of a batch are
    sorted by their first ``length`` bytes, which are a window. A context that
    goes on in the next batch leaves hashes of its windows behind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before, seen = None, (None,) * 4, np.zeros(0, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            keys = [batch[c].to_numpy() for c in ("context", "id", "place", "n")]
            new, before = _new(before, *keys), tuple(k[-1] for k in keys)
            if not new.all():
                batch = batch.filter(pa.array(new))
            sure = batch["n"].to_numpy() > 0
            if sure.any():
                yield batch.filter(pa.array(sure)).select(["id", "place", "context", "n"])
                batch = batch.filter(pa.array(~sure))
            if not len(batch):
                continue
            data, offsets = raw_bytes(batch["bytes"])
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            ident, place, context = (batch[c].to_numpy() for c in ("id", "place", "context"))
            count = place & ((1 << _COUNT) - 1)
            row = np.repeat(np.arange(len(batch)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            window = offsets[row] + step
            order, equal = _suffix_order(data, window, context[row], length)
            again = np.zeros(len(row), bool)
            again[order[1:]] = equal
            if context[0] != last:
                seen = seen[:0]
            goes_on = np.flatnonzero(~again & ((context[row] == last) | (context[row] == context[-1])))
            hashes = Spans(gram_hashes(data)).hash(window[goes_on], window[goes_on] + length)
            again[goes_on] = (context[row[goes_on]] == last) & np.isin(hashes, seen)
            if context[-1] != last:
                last, seen = context[-1], seen[:0]
            seen = np.union1d(seen, hashes[context[row[goes_on]] == last])
            if again.any():
                row, step = row[again], step[again]
                start = ((place[row] >> _COUNT) & ((1 << _START) - 1)) + step
                yield _sure(ident[row], place[row] >> (_START + _COUNT), start, np.ones(len(row), np.int64), "n")

    return run


def _suffix_order(data: np.ndarray, start: np.ndarray, context: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``data`` at ``start`` in order of context, first
    ``length`` bytes and row, and which of them, from the second on, have the
    context and bytes of the one before."""
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[start].view(f"S{length}").ravel()
    order = np.lexsort((suffixes, context))
    suffixes, context = suffixes[order], context[order]
    return order, (suffixes[1:] == suffixes[:-1]) & (context[1:] == context[:-1])


def _inside(data: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which places between ``low`` and ``high`` lie inside a UTF-8 character."""
    inside = (at > low) & (at < high)
    inside[inside] = data[at[inside]] & 0xC0 == 0x80
    return inside


def _cut(length: int, characters: bool):
    """Documents with the spans of repeated windows to what is left. Spans
    grow to whole ``characters`` if asked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw_bytes(batch["text"])
            bounds, start, count, _, _ = _read_spans(batch["spans"])
            end = start + count + length - 1
            if characters:
                row = np.repeat(np.arange(len(batch)), np.diff(bounds))
                low, high = offsets[row], offsets[row + 1]
                for _ in range(3):  # a character has four bytes at most
                    start = start - _inside(data, low + start, low, high)
                    end = end + _inside(data, low + end, low, high)
            kept, removed = [], []
            for row in range(len(batch)):
                text = data[offsets[row] : offsets[row + 1]].tobytes()
                left, at, gone = [], 0, []
                for a, b in sorted(zip(start[bounds[row] : bounds[row + 1]].tolist(), end[bounds[row] : bounds[row + 1]].tolist())):
                    if gone and a <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], b)
                    else:
                        gone.append({"start": a, "end": b})
                for span in gone:
                    left.append(text[at : span["start"]])
                    at = span["end"]
                kept.append(b"".join([*left, text[at:]]))
                removed.append(gone)
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.binary()), spans], ["row", "kept", "removed"])

    return run


def remove_repeats(documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text", characters: bool = False) -> DataFrame:
    """``documents`` with, for the text, ``kept`` (binary: its UTF-8 bytes
    without repeats) and ``removed`` (the maximal runs of removed bytes, ``start`` and
    ``end``). A byte is removed if a string of ``length`` bytes over it also
    starts earlier: in a document with a smaller id, or before it in the same
    one. Strings never cross documents and are judged on the input. With
    ``characters``, a character that loses a byte is removed as a whole.

    A null text counts as empty. A null id counts as smaller than any other.
    Rows with the same id and text are one document and get the same result;
    of different texts with one id, either may count as the earlier. Columns
    named ``kept`` or ``removed`` are replaced; others stay."""
    if not GRAM * 4 <= length < 1 << _COUNT:
        raise ValueError(f"length must be from {GRAM * 4} to {(1 << _COUNT) - 1} bytes")
    others = [c for c in documents.columns if c not in ("kept", "removed", text_column)]
    digest = F.xxhash64(text_column)
    # Rows with equal id and tag are one document. Null ids are told apart by more of the digest.
    docs = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)) + F.shiftrightunsigned(digest, _TAG)).alias("id"),
        digest.bitwiseAND((1 << _TAG) - 1).cast("int").alias("tag"),
        F.col(text_column).cast("string").alias("text"),
        F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("row"),
    )

    def by_document(spans: DataFrame) -> DataFrame:
        tag = F.shiftright("place", _START + _COUNT).cast("int").alias("tag")
        return spans.groupBy("id", tag).agg(F.collect_list(F.struct("place", "context", "n")).alias("spans"))

    parsed = docs.select("id", "tag", "text").mapInArrow(returning_memory(_parse(length)), _PHRASES)
    spans = parsed.repartition("context").sortWithinPartitions("context", "phrase", "id", "place").mapInArrow(returning_memory(_settle), _FOUND)
    doubts = docs.join(by_document(spans), ["id", "tag"]).mapInArrow(returning_memory(_quote(length)), _DOUBTS)
    repeats = doubts.repartition("context").sortWithinPartitions("context", "id", "place", "n").mapInArrow(returning_memory(_compare(length)), _FOUND)
    result = "kept binary, removed array<struct<start: long, end: long>>"
    schema = T.StructType([docs.schema["row"], *T.StructType.fromDDL(result)])
    cut = docs.join(by_document(repeats), ["id", "tag"], "left").mapInArrow(returning_memory(_cut(length, characters)), schema)
    return cut.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)], "kept", "removed")
