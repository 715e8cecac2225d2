"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its next free slot, until the table
is full. All shards get the same number of slots, give or take one, and when a
shard comes or goes few slots change hands, so few rows move. A row finds its
shard with one hash and one look-up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime; the table's size, and so the bound of what is broadcast


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that owns it. ``slots`` must be a
    prime, so that every step width visits all slots."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one for each slot")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owners, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owners[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owners[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owners


def place(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` (the shard's name), by a hash of
    the ``keys`` columns. Rows with equal keys share a shard; a null key is a
    value like any other. Columns with these two names are replaced."""
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(slot_owners(shards, slots))], "slot int, shard string"
    )
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    placed = rows.withColumn("slot", slot).drop("shard").join(F.broadcast(table), "slot")
    return placed.select(*[F.col(f"`{c}`") for c in kept], "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed rows as one folder for each shard. A shard's slots are
    dealt out over ``files_per_shard`` tasks, so a large shard isn't one task."""
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    placed.repartition(F.col("shard"), part).write.partitionBy("shard").parquet(path)
