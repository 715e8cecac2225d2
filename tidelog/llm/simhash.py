"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

A fingerprint has the majority bit of the hashes of all word shingles. Texts
are linked if few bits differ. Candidates come from tables that each look at
about half of the bits. The masks are the words of a Hadamard code, spread over
the bits: for any set of ``distance`` bits there is a mask that has none of
them, so every pair within the distance has equal keys in some table. No pair is
missed, and unlike cutting a fingerprint into bands, keys stay long.

Only distinct fingerprints enter the tables, each with the smallest id of its
texts. Buckets with several are compared in tiles of bounded size, and a tile
returns at most one link for each of its fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidelog.llm.arrow import map_column, smallest_linked, sorted_groups, texts
from tidelog.operators.components import component_labels
from tidelog.session import cut_lineage

TILE = 1024  # fingerprints of a bucket compared with as many others at a time
_SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; without words it is zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    start = (end - size)[: max(1, len(words) - shingle + 1)]
    end = end[min(shingle, len(words)) - 1 :]
    hashes = np.array([xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(start.tolist(), end.tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Eight counts of one byte each are added at a time, 255 rows at most.
    counts = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255), axis=0).view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def covering_masks(distance: int) -> list[int]:
    """Masks over 64 bits. Each bit has a non-zero vector of ``distance`` + 1
    binary digits, and mask v has the bits whose vectors have an odd number of
    digits in common with v. Any ``distance`` vectors leave a v that is
    orthogonal to them all."""
    vectors = [i % ((2 << distance) - 1) + 1 for i in range(64)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 << distance)]


def fingerprints(documents: DataFrame, shingle: int = 4, text_column: str = "text", keep: bool = False) -> DataFrame:
    """``documents`` with ``bits``, the fingerprint as a signed long. A null
    text counts as empty."""

    def prepare():
        return lambda column: [pa.array(np.array([fingerprint(t, shingle) for t in texts(column)], np.uint64).view(np.int64))]

    return map_column(documents, text_column, prepare, "bits long", keep)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(nodes: DataFrame, distance: int, tile: int = TILE) -> DataFrame:
    """Links ``(src, dst)`` that connect all ``nodes(id, bits)`` which differ
    in up to ``distance`` bits; ids and bits are distinct."""
    tables = F.array(*[
        F.struct(F.lit(i).alias("nth"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(covering_masks(distance))
    ])
    keyed = nodes.select("id", "bits", F.explode(tables).alias("t")).select("id", "bits", "t.nth", "t.key")
    buckets = keyed.groupBy("nth", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / tile).cast("int")
    mine = F.pmod(F.xxhash64("bits"), "parts").cast("int")
    # Spark takes the exploded keys for as small as the nodes and would send them all through the driver.
    dealt = keyed.hint("merge").join(buckets, ["nth", "key"]).withColumn("parts", parts).withColumn("mine", mine)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = ["nth", "key", "low", "high"]
    dealt = dealt.select("id", "bits", "nth", "key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src, dst = [], []
        for group in sorted_groups(batches, tiles):
            if len(group) < 2:
                continue
            ident, bits = group["id"].to_numpy(), group["bits"].to_numpy().view(np.uint64)
            order = np.argsort(ident)
            ident, bits = ident[order], bits[order]
            a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= distance)
            if len(a) > len(ident):
                label = smallest_linked(len(ident), a, b)
                linked = label != np.arange(len(ident))
                src.append(ident[linked])
                dst.append(ident[label[linked]])
            if len(src) >= 1000:
                yield pa.RecordBatch.from_pydict({"src": np.concatenate(src), "dst": np.concatenate(dst)})
                src, dst = [], []
        if src:
            yield pa.RecordBatch.from_pydict({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    return dealt.repartition(*tiles).sortWithinPartitions(*tiles).mapInArrow(compare, "src long, dst long").distinct()


def near_groups(rows: DataFrame, distance: int) -> DataFrame:
    """``(bits, component_id)`` for the distinct fingerprints of ``rows(id,
    bits)`` with an id: the smallest id among all that links lead to."""
    nodes = cut_lineage(rows.where("id is not null").groupBy("bits").agg(F.min("id").alias("id")))
    # Fingerprints are the nodes, since one id may have several.
    labels = component_labels(near_links(nodes.select(F.col("bits").alias("id"), "bits"), distance)).withColumnRenamed("node", "bits")
    grouped = cut_lineage(nodes.join(labels, "bits", "left").select("bits", "id", F.coalesce("component", "bits").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "component").select("bits", "component_id")


def near_duplicates(
    documents: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each document: its id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that links lead to, its own
    included. Documents are linked if at most ``distance`` bits differ.

    Texts without words have fingerprint zero and are linked like any other.
    Repeated rows each get their row. A null id takes part in no group but
    gets the smallest id of the texts with the same fingerprint, if any."""
    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    rows = cut_lineage(fingerprints(rows, shingle))
    groups = near_groups(rows, distance)
    return rows.join(groups, "bits", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
