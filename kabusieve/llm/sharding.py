"""Stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, and each claims the first slot in its
order that is still free, until all are taken.  Shards then hold equal shares to
within one slot, and when a shard leaves, few slots change between the others.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the place in ``shards`` of the shard that claimed it.

    ``slots`` must be a prime number of at least the number of shards; shard
    names must differ.
    """
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("there must be 1 to as many shards as slots, with different names")
    wishes = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        wishes.append([int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1])
    owners, free = [-1] * slots, slots
    while free:
        for shard, wish in enumerate(wishes[:free]):
            while owners[wish[0]] >= 0:
                wish[0] = (wish[0] + wish[1]) % slots
            owners[wish[0]] = shard
            free -= 1
    return owners


def assign_shards(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, from the hash of ``key``.

    Rows with equal keys share a shard, those with a null key too.  The lookup
    table has ``slots`` rows whatever the input's size, so it is broadcast and
    the rows don't move.  Columns named ``slot`` or ``shard`` are replaced.
    """
    names = F.array(*map(F.lit, shards))
    owners = F.from_json(F.lit(str(lookup_table(shards, slots))), "array<int>")
    table = rows.sparkSession.range(1).select(F.posexplode(owners)).select(
        F.col("pos").alias("slot"), F.element_at(names, F.col("col") + 1).alias("shard"))
    placed = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*(F.col(f"`{c}`") for c in placed.columns), "shard")
