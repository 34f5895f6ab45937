"""Placing documents on shards with a permutation-filled lookup table.

Every shard ranks the slots of a table by its own permutation, and shards take
turns claiming the best slot that is still free.  The table's prime size makes
any start and step a full permutation.  Each shard ends up with the same number
of slots, give or take one, and adding or removing a shard moves few slots of
the others.  A document's slot is the hash of its key, so placing it is one
lookup in a broadcast table of fixed size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.llm.rows import free_name

TABLE_SIZE = 65_537  # prime


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that holds each slot."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("name between one shard and as many as there are slots, each once")
    orders = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        start, step = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:16], "big")
        orders.append([start % size, step % (size - 1) + 1])
    owners, free = [-1] * size, size
    while free:
        for shard, order in enumerate(orders):
            if not free:
                break
            while owners[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % size
            owners[order[0]] = shard
            free -= 1
    return owners


def slots(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Rows (slot, shard) of the lookup table."""
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, size)))), ",").cast("array<int>")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.element_at(names, F.col("owner") + 1).alias("shard")
    )


def assign_shards(
    docs: DataFrame, shards: list[str], keys: tuple[str, ...] = ("doc_id", "text"), size: int = TABLE_SIZE
) -> DataFrame:
    """``docs`` with a column ``shard`` that depends only on the values of ``keys``.

    The default keys spread rows whose ids are null or repeated by their text;
    rows equal in all keys share a shard.  A null is a key value like any
    other.  A column of ``docs`` already named ``shard`` is replaced.
    """
    docs = docs.drop("shard")
    slot = free_name(docs, "_slot")
    table = slots(docs.sparkSession, shards, size).withColumnRenamed("slot", slot)
    placed = docs.withColumn(slot, F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), slot).drop(slot)
