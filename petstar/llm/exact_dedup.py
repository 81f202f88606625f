"""Exact duplicates by an extendible hash index on shared files.

The index is one narrow row per document: a 64-bit hash of its text as the key, its
length and its digest. A directory divides the keys into buckets by their leading bits.
A bucket whose texts are too many for one task splits by the next bit, and the
directory doubles when it has no bit left, until every bucket fits. Each bucket then
has an owner task: it receives the bucket's texts once, chains those that share a key
and compares their bytes.

A single key can outgrow a bucket, and no split divides it: a text that makes up a third
of the corpus, say. There can only be as many such keys as the corpus has bucketfuls.
Their texts are combined where they are read, so that their owners get one copy of each
from every task. Everything runs on built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.storage import settled, written

BUCKET_BYTES = 32 << 20
# Beyond so many bucketfuls, buckets grow instead of the directory, which every task holds.
BUCKETS = 1 << 16
# So many bits more than evenly filled buckets need may tell full ones apart.
SPARE_BITS = 3


def directory(loads: DataFrame, bucket_bytes: int, depth: int) -> DataFrame:
    """``slot`` and ``owner`` (from 0) for the slots of the deepest directory in use.

    ``loads`` holds the ``bytes`` of every ``key``; a slot is its first ``depth`` bits. A slot's bucket is the shortest prefix
    of its bits whose texts fit; one that is still too full at the last bit stays so.
    """
    slots = loads.groupBy(_slot("key", depth).alias("slot")).agg(F.sum("bytes").alias("bytes"))
    slots = settled(slots)  # at most 2 ** depth rows
    depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    prefix = F.expr(f"shiftright(slot, {depth} - depth)").alias("prefix")
    buckets = depths.groupBy("depth", prefix).agg(F.sum("bytes").alias("bytes"))
    fitting = buckets.where((F.col("bytes") <= bucket_bytes) | (F.col("depth") == depth)).select("depth", "prefix")
    bucket = F.min(F.struct("depth", "prefix")).alias("bucket")
    found = depths.select("slot", "depth", prefix).join(fitting, ["depth", "prefix"]).groupBy("slot").agg(bucket)
    # One row per slot, so one window task is fine.
    in_order = Window.orderBy(F.expr(f"shiftleft(bucket.prefix, {depth} - bucket.depth)"))
    return found.select("slot", (F.dense_rank().over(in_order) - 1).alias("owner"))


def _slot(key: str, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth).cast("int")


def duplicate_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES, key: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """``id``, ``keep_id`` (the largest id with the same text), ``group_size`` (rows with
    that text), ``kept`` and ``text_sha256`` for every row of ``docs``.

    A null text counts as empty. A null id gives way to any other; rows that share both
    text and id get the same answer. ``key`` hashes a text to a long; keys that collide
    cost time, never a wrong answer.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", key(F.col("text")).cast("long"))
    index = written(rows.select("id", "key", F.octet_length("text").alias("bytes"), F.sha2("text", 256).alias("text_sha256")), "hash-index")

    volume = index.agg(F.sum("bytes")).first()[0] or 0
    bucket_bytes = max(bucket_bytes, volume // BUCKETS)
    depth = max(1, (volume // bucket_bytes).bit_length() + SPARE_BITS)
    loads = index.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    heavy = settled(loads.where(F.col("bytes") > bucket_bytes).select("key"))  # at most BUCKETS rows
    owners = settled(directory(loads.where(F.col("bytes") <= bucket_bytes), bucket_bytes, depth))

    group = [F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    digest = F.sha2("text", 256).alias("text_sha256")
    light = rows.join(F.broadcast(heavy), "key", "left_anti").withColumn("slot", _slot("key", depth)).join(F.broadcast(owners), "slot")
    tasks = (owners.agg(F.max("owner")).first()[0] or 0) + 1
    chained = light.repartitionById(tasks, F.col("owner")).groupBy("owner", "key", "text").agg(*group)
    chained = chained.where("group_size > 1").select("key", digest, "keep_id", "group_size")
    found = index.join(F.broadcast(heavy), "key", "left_anti").join(chained, ["key", "text_sha256"], "left")
    if not heavy.isEmpty():
        combined = rows.join(F.broadcast(heavy), "key", "left_semi").groupBy("key", "text").agg(*group)
        # Texts of one heavy key are copies of each other, but for collisions.
        combined = settled(combined.select("key", digest, "keep_id", "group_size"))
        found = found.unionByName(index.join(F.broadcast(heavy), "key", "left_semi").join(combined, ["key", "text_sha256"]))
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id")
    size = F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
    return found.select("id", keep, size, "text_sha256").withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))
