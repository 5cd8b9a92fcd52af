"""Placing rows on shards through a lookup table that the shards fill in turns.

The table has a prime number of slots. Every shard has its own order of
preference over all slots, and the shards take turns claiming their next free
slot. Shares differ by at most one slot, and when a shard joins or leaves, few
rows move besides those it gains or loses. A row's slot is the hash of its key,
so a key with many rows keeps them together; add a column to the key to spread
them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def _preference(shard: str, slots: int) -> tuple[int, int]:
    """Start and step of a shard's walk over the slots; a prime table is visited whole."""
    digest = hashlib.sha256(shard.encode("utf-8")).digest()
    return int.from_bytes(digest[:8], "little") % slots, int.from_bytes(digest[8:16], "little") % (slots - 1) + 1


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot. ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be named, each once")
    if any("\n" in shard for shard in shards):
        raise ValueError("shard names can't hold line breaks")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime of at least the number of shards")
    owner = [-1] * slots
    at, step = map(list, zip(*(_preference(shard, slots) for shard in shards), strict=True))
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as ``slot, shard``, with exactly ``slots`` rows."""
    owners = ",".join(map(str, fill_slots(shards, slots)))
    numbers = F.split(F.lit(owners), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return (
        spark.range(1)
        .select(F.posexplode(numbers).alias("slot", "_owner"))
        .select("slot", F.get(names, F.col("_owner").cast("int")).alias("shard"))
    )


def place(df: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Every row with its ``slot`` and ``shard``; columns of those names are replaced.

    Null keys hash like any value, so rows without a key share one slot. The
    broadcast table has ``slots`` rows at any size of the input.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    table = F.broadcast(slot_table(df.sparkSession, shards, slots))
    return df.drop("shard").withColumn("slot", slot).join(table, "slot")
