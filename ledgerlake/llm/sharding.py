"""Stable placement of documents on shards through a lookup table.

Every shard has its own order of preference over the slots of a table whose size
is a prime.  The shards take turns, each claiming the first slot of its order
that is still free, until none is left.  All shards then hold equally many slots
but for one, and a change in the number of shards moves few others.
"""

from __future__ import annotations

import hashlib
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537
SHARDS = 64


def lookup_table(shards: int, slots: int = TABLE_SLOTS) -> list[int]:
    """The shard of each slot; ``slots`` must be a prime above the number of shards."""
    if not 0 < shards < slots:
        raise ValueError(f"{shards} shards do not fit {slots} slots")
    if any(slots % n == 0 for n in range(2, isqrt(slots) + 1)):
        raise ValueError(f"the number of slots must be a prime, and {slots} is none")

    def number(shard: int, purpose: str) -> int:
        return int.from_bytes(hashlib.blake2b(f"{purpose} {shard}".encode(), digest_size=8).digest())

    place = [number(s, "first slot") % slots for s in range(shards)]
    stride = [number(s, "stride") % (slots - 1) + 1 for s in range(shards)]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % shards
        while table[place[shard]] >= 0:
            place[shard] = (place[shard] + stride[shard]) % slots
        table[place[shard]] = shard
    return table


def with_shard(docs: DataFrame, shards: int = SHARDS, slots: int = TABLE_SLOTS) -> DataFrame:
    """``docs`` with the column ``shard``, from 0 to ``shards`` - 1; an existing one is replaced.

    A document is placed by a hash of its doc_id, or of its text where it has
    none, so rows with the same doc_id share a shard.  The lookup table has
    ``slots`` rows at any size of ``docs`` and is sent to every task.
    """
    table = ",".join(map(str, lookup_table(shards, slots)))
    places = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(table), ",")).alias("slot", "place"))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"))
    placed = docs.select(kept.alias("row"), F.pmod(key, F.lit(slots)).cast("int").alias("slot")).join(F.broadcast(places), "slot")
    return placed.select("row.*", F.col("place").cast("int").alias("shard"))
