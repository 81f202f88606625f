"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no ring, no table
of assignments. When a shard is appended, the only keys that move are those that the
new shard takes, one in as many as there are shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.storage import settled

# Multiplier of the 64-bit linear congruential generator that the published
# algorithm draws its jumps from.
JUMP_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    live = np.arange(len(state))  # keys whose next jump may still be inside
    while len(live):
        state[live] = state[live] * np.uint64(JUMP_MULTIPLIER) + np.uint64(1)
        fraction = ((state[live] >> np.uint64(33)).astype(np.float64) + 1) / (1 << 31)
        jump = ((shard[live] + 1) / fraction).astype(np.int64)
        inside = jump < shards
        live = live[inside]
        shard[live] = jump[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32())

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key_col: str, shards: int, slot_rows: int = 100_000) -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, 2, ... within each shard) and ``grown_shard``, the
    shard with one more of them.

    Rows are numbered in blocks of about ``slot_rows`` and each block starts after the
    rows of the blocks before it, so no task sees a whole shard. Rows that repeat a key
    share its shard and take slots of their own. Columns of ``rows`` that have one of the
    three names already are an error. Pass narrow rows: they are kept once in the shared
    folder.
    """
    taken = {"shard", "slot", "grown_shard"} & {c.lower() for c in rows.columns}
    if taken:
        raise ValueError(f"rename these columns first: {', '.join(sorted(taken))}")
    given = F.struct(*rows.columns).alias("row")
    sharded = settled(rows.select(given, shard_of(F.col(key_col), shards).alias("shard"), shard_of(F.col(key_col), shards + 1).alias("grown_shard")))
    blocks = sharded.count() // (shards * slot_rows) + 1
    sharded = sharded.withColumn("block", F.pmod(F.xxhash64(F.lit("slot"), F.col("row")[key_col]), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "block").orderBy("row")
    numbered = sharded.withColumn("place", F.row_number().over(inside) - 1)
    slot = (F.col("start") + F.col("place")).alias("slot")
    return numbered.join(starts, ["shard", "block"]).select("row.*", "shard", slot, "grown_shard")
