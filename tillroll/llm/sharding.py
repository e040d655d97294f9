"""Consistent placement of rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own. The
shards take turns, each claiming its most preferred free slot, until the table is
full. Shards then own almost equally many slots, and when a shard is added or
removed few slots change hands. A row hashes to a slot; the table, whose size is a
parameter, is broadcast, so placing a row is one lookup.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the owning shard of each slot. ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and no more than the slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    preferred = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    steps = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owners, free = [-1] * slots, slots
    while True:
        for shard, step in enumerate(steps):
            slot = preferred[shard]
            while owners[slot] >= 0:
                slot = (slot + step) % slots
            owners[slot] = shard
            preferred[shard] = (slot + step) % slots
            free -= 1
            if not free:
                return owners


def assign_shards(rows: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Adds ``slot`` and ``shard`` to ``rows``; equal keys always go to the same shard.

    Rows whose key columns are all null are spread by the hash of the whole row, so
    that they don't fill one shard. Columns named ``slot`` or ``shard`` are replaced.
    """
    rows = rows.drop("slot", "shard")
    spark = rows.sparkSession
    table = spark.range(1).select(
        F.posexplode(F.from_json(F.lit(json.dumps(lookup_table(shards, slots))), "array<int>")).alias("slot", "owner"))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = table.select("slot", F.get(names, F.col("owner")).alias("shard"))
    whole = F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns))
    place = F.when(F.coalesce(*(F.col(c).cast("string") for c in keys)).isNull(), whole).otherwise(F.xxhash64(*keys))
    return rows.withColumn("slot", F.pmod(place, F.lit(slots)).cast("int")).join(F.broadcast(table), "slot")
