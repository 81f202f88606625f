"""Archive fixity by Merkle trees.

Web pages are kept as WARC records at fixed offsets of archives. To find out whether two
replicas still agree, each record is hashed, hashes of neighbouring records are hashed
into one per range of offsets, those into wider ranges, and so on up to one root per
archive. Replicas compare roots; only where these differ are the ranges below compared,
down to the damaged records. Records are hashed where they are read; only the hashes are
sorted and compared. Everything runs on built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.storage import settled

LEAF_BYTES = 64 << 10
FAN_OUT = 16


def warc_record(url: Column, payload: Column, record_id: Column) -> Column:
    """A WARC 1.1 resource record with its closing blank lines; null parts are empty."""
    body = F.coalesce(payload, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        record_id.cast("string"),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head, body, F.lit("\r\n\r\n"))


def archive_pages(pages: DataFrame, archive_rows: int = 10_000, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """``archive``, ``record_id`` and ``record`` of every page.

    Pages are dealt to archives of about ``archive_rows`` records by a hash of their id and
    address; rows that repeat an id are separate records."""
    archives = pages.count() // archive_rows + 1
    record_id = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return pages.select(
        F.pmod(F.xxhash64(id_col, url_col), F.lit(archives)).alias("archive"),
        F.col(id_col).cast("long").alias("record_id"),
        warc_record(F.col(url_col), F.col(payload_col), record_id).alias("record"),
    )


def record_hash(record: Column) -> Column:
    return F.sha2(F.coalesce(record, F.lit("")), 256)


def placed_records(records: DataFrame) -> DataFrame:
    """Add the ``offset`` of every record in its archive, where records follow each other
    by id. ``records`` has ``archive``, ``record_id``, ``length`` (bytes) and ``hash``."""
    order = Window.partitionBy("archive").orderBy("record_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))


def _tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Hashes by archive and range, from the records up to the archives' roots. Each level
    is stored and made from the one below."""
    level = settled(records.select("archive", F.col("offset").alias("node"), "record_id", "length", "hash"))
    tree, width = [level], LEAF_BYTES
    for _ in range(levels):
        children = F.sort_array(F.collect_list(F.struct("node", "hash")))
        level = level.groupBy("archive", F.floor(F.col("node") / width).alias("parent")).agg(F.sha2(children.cast("string"), 256).alias("hash"))
        level = settled(level.withColumnRenamed("parent", "node"))
        tree.append(level)
        width = FAN_OUT
    return tree


def fixity_audit(expected: DataFrame, replica: DataFrame) -> DataFrame:
    """The records on which two replicas differ: ``archive``, ``offset``, ``length``,
    ``record_id`` and ``status``.

    Both sides have ``archive``, ``offset``, ``length``, ``record_id`` and ``hash``. ``changed`` records differ in
    content, ``missing`` ones are only in ``expected`` and ``extra`` ones only in
    ``replica``. Records that share an offset are compared one by one by their hash.
    """
    last = expected.agg(F.max("offset")).first()[0] or 0
    last = max(last, replica.agg(F.max("offset")).first()[0] or 0)
    levels, reach = 1, LEAF_BYTES
    while reach <= last:
        levels, reach = levels + 1, reach * FAN_OUT
    ours, theirs = _tree(expected, levels), _tree(replica, levels)
    suspect = None
    for level in range(levels, 0, -1):
        a, b = ours[level], theirs[level]
        if suspect is not None:  # only what lies below a range that differs
            a, b = (x.join(suspect, [x["archive"] == suspect["_archive"], F.floor(x["node"] / FAN_OUT) == suspect["_node"]], "left_semi") for x in (a, b))
        both = a.withColumnRenamed("hash", "h1").join(b.withColumnRenamed("hash", "h2"), ["archive", "node"], "full")
        suspect = settled(both.where(~F.col("h1").eqNullSafe(F.col("h2"))).select(F.col("archive").alias("_archive"), F.col("node").alias("_node")))
    near = [x.join(suspect, [x["archive"] == suspect["_archive"], F.floor(x["node"] / LEAF_BYTES) == suspect["_node"]], "left_semi") for x in (ours[0], theirs[0])]
    turn = Window.partitionBy("archive", "node").orderBy("hash")
    a, b = (x.withColumn("turn", F.row_number().over(turn)) for x in near)
    b = b.select("archive", "node", "turn", F.col("hash").alias("h2"), F.col("length").alias("l2"), F.col("record_id").alias("r2"))
    status = F.when(F.col("h2").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    differ = a.join(b, ["archive", "node", "turn"], "full").where(~F.col("hash").eqNullSafe(F.col("h2")))
    return differ.select(
        "archive", F.col("node").alias("offset"), F.coalesce("length", "l2").alias("length"), F.coalesce("record_id", "r2").alias("record_id"), status.alias("status")
    )
