"""Token ids in ORC files, written in document order and read back by stripe.

ORC stores integer lists with run-length encoding, keeps minima and maxima per row
group, and a Bloom filter on the document id lets a lookup skip whole stripes. Any
stripe can be read by itself, so reading is as parallel as the files are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petstar.llm.bpe import encode

END_ID = 2


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    row_group: int = 10_000,
    stripe_bytes: int = 64 << 20,
) -> None:
    """Encode every text, end it with ``end_id`` and write the ids to ``path``.

    Files hold ranges of ``id_col`` in ascending order (a null id comes first); rows
    that repeat an id are kept, side by side. A null text has the end id alone.
    """
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ids = F.concat(encode(F.col("text"), tokenizer_file), F.array(F.lit(end_id)))
    (
        ordered.select("doc_id", ids.alias("ids"))
        .write.option("orc.compress", "ZSTD")
        .option("orc.stripe.size", stripe_bytes)
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", row_group)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``file`` that holds them. A filter on ``doc_id``
    reads only the row groups that can hold it."""
    stored = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return stored.select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))


def with_starts(counts: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before a row, in file order.

    ``counts`` has ``doc_id``, ``file`` and ``n_tokens``. Each file's rows are summed
    in one task, which is bounded by the file; across files only one total per file is
    summed.
    """
    files = counts.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    order = Window.orderBy(F.col("first").asc_nulls_first(), "file")
    files = files.select("file", F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("file").orderBy("doc_id", *[c for c in counts.columns if c not in ("doc_id", "file")])
    within = F.coalesce(F.sum("n_tokens").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.withColumn("_within", within).join(files, "file").withColumn("start", F.col("ahead") + F.col("_within")).drop("ahead", "_within")
