"""Streaming jobs over raw rows and sales.

Every job is a plain transformation of a streaming DataFrame plus a runner that
starts it with a checkpoint, processes what is available (``availableNow``) or
keeps running (a processing-time trigger), and reads the result back.

* Stateless jobs (raw rows -> fact rows) append through the file sink, whose
  commit log makes each micro-batch land exactly once across restarts.
* Aggregates run in update mode; the changed rows of each micro-batch go to a
  ``KeyedLog``. No watermark drops late sales: the result must count a sale in its
  own month or day however late it arrives, so the state keeps every group (a
  calendar of months, store-days); on a cluster the RocksDB state store keeps
  that state off the JVM heap.
* Deduplication keeps the seen sale keys in state (``dropDuplicates``) and appends
  each key's first row once.
* The first purchase and the buying spells of a customer are read from its sums per day,
  which the stream keeps up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petstar.functions.money import exact_sum
from petstar.operators.lineage import materialize
from petstar.plans import star as S
from petstar.sources.csv_lines import file_lines, files_with_open_quote, lines_to_raw, number_lines, text_schema
from petstar.sources.schema import RAW_COLUMNS
from petstar.sources.tables import read_if_present
from petstar.streaming.state import KeyedLog, stream_dir

FACT_COLUMNS = (
    "sale_key", "customer_key", "seller_key", "product_key", "store_key", "supplier_key", "date_key",
    "source_file", "source_row_id", "sale_dt", "sale_quantity_int", "sale_total_price_num", "product_price_num",
)


def read_table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int = 200) -> DataFrame:
    """A Parquet table (one file, or a folder of files) as a stream of its files, at most
    ``max_files`` in a micro-batch.

    The stream source takes a single file only by a pattern, so the path's last character
    is written as a set of one: ``sales.parque[t]`` matches that table and no other.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


# Transformations -------------------------------------------------------------------

def fact_rows(raw_stream: DataFrame) -> DataFrame:
    """One fact row per raw row, exactly as the batch star job builds it."""
    return S.build_fact_sales(raw_stream)


def monthly_revenue(sales: DataFrame) -> DataFrame:
    dated = sales.where(F.col("sale_dt").isNotNull())
    return dated.groupBy(F.year("sale_dt").alias("year"), F.month("sale_dt").alias("month")).agg(
        exact_sum("sale_total_price_num").alias("_rev"), F.count(F.lit(1)).alias("orders_count")
    ).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("_rev").cast("double").alias("monthly_revenue"),
        F.col("orders_count").cast("bigint").alias("orders_count"),
    )


def store_daily_revenue(sales: DataFrame) -> DataFrame:
    dated = sales.where(F.col("sale_dt").isNotNull())
    return dated.groupBy("store_key", "sale_dt").agg(
        exact_sum("sale_total_price_num").alias("_rev"), F.count(F.lit(1)).alias("sales_count")
    ).select(
        "store_key",
        "sale_dt",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("sales_count").cast("bigint").alias("sales_count"),
    )


def unique_sales(sales: DataFrame) -> DataFrame:
    """One row per sale key: the first row seen; later repeats are dropped."""
    return sales.dropDuplicates(["sale_key"])


def customer_daily_revenue(sales: DataFrame) -> DataFrame:
    """Exact revenue per customer and day with sales."""
    dated = sales.where(F.col("sale_dt").isNotNull())
    return dated.groupBy("customer_key", "sale_dt").agg(exact_sum("sale_total_price_num").cast("double").alias("revenue"))


def first_purchases(days: DataFrame) -> DataFrame:
    """Per customer: the earliest of its days with sales, and that day's revenue."""
    first = days.groupBy("customer_key").agg(F.min("sale_dt").alias("first_sale_dt"), F.min_by("revenue", "sale_dt").alias("first_day_revenue"))
    return first.select("customer_key", "first_sale_dt", "first_day_revenue")


def customer_sale_days(sales: DataFrame) -> DataFrame:
    """Number of sales and exact revenue per customer and day with sales."""
    dated = sales.where(F.col("sale_dt").isNotNull())
    return dated.groupBy("customer_key", "sale_dt").agg(F.count(F.lit(1)).alias("sales_count"), exact_sum("sale_total_price_num").alias("revenue"))


def buying_spells(days: DataFrame, gap_days: int = 30) -> DataFrame:
    """Spells of buying: runs of a customer's sale days, each at most ``gap_days`` after the
    one before. A late sale changes one day, and may so lengthen or join spells."""
    order = Window.partitionBy("customer_key").orderBy("sale_dt")
    apart = F.datediff("sale_dt", F.lag("sale_dt").over(order)) > gap_days
    numbered = days.withColumn("_apart", apart).withColumn("_spell", F.sum(F.when(F.col("_apart"), 1).otherwise(0)).over(order))
    return numbered.groupBy("customer_key", "_spell").agg(
        F.min("sale_dt").alias("first_dt"),
        F.max("sale_dt").alias("last_dt"),
        F.count(F.lit(1)).alias("sale_days"),
        F.sum("sales_count").alias("sales_count"),
        F.sum("revenue").cast("double").alias("revenue"),
    ).drop("_spell")


# Runners ---------------------------------------------------------------------------

def _finish(query, available_now: bool):
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def append_files(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"):
    """Append a stateless or deduplicated stream to Parquet files, exactly once."""
    writer = stream.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer.outputMode("append"), available_now, interval).start(), available_now)


def upsert_keyed(stream: DataFrame, log: KeyedLog, checkpoint: str, available_now: bool = True, interval: str = "1 minute"):
    """Run an update-mode aggregate into a ``KeyedLog``."""
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log.write_batch)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def run_to_files(spark: SparkSession, job: str, source: str, stream: DataFrame) -> DataFrame:
    base = stream_dir(spark, job, source)
    append_files(stream, f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{base}/out")


def run_to_keyed_log(spark: SparkSession, job: str, source: str, stream: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    base = stream_dir(spark, job, source)
    log = KeyedLog(f"{base}/out", keys)
    upsert_keyed(stream, log, f"{base}/checkpoint")
    return log.current(spark, stream.schema)


# Late arrivals ---------------------------------------------------------------------

LATE_COLUMNS = "sale_key string, source_file string, source_row_id string, sale_dt date, arrival_batch bigint, watermark_dt date, days_behind int, is_late boolean"


class LateSaleFlagger:
    """Flags sales dated more than ``bound_days`` before the latest sale date seen
    in earlier micro-batches (the stream's event-time watermark).

    Spark's own watermark drops late rows from stateful operators; to flag rows
    instead, the watermark is kept as a one-row progress record per micro-batch.
    A replayed batch reads only the records of earlier batches and overwrites its
    own output and record, so replays give the same flags.
    """

    def __init__(self, out_path: str, progress_path: str, bound_days: int = 31):
        self.out_path = out_path
        self.progress_path = progress_path
        self.bound_days = bound_days

    def _latest_before(self, spark: SparkSession, batch_id: int):
        progress = read_if_present(spark, self.progress_path)
        if progress is None:
            return None
        return progress.where(F.col("_batch") < batch_id).agg(F.max("latest_dt")).first()[0]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = self._latest_before(spark, batch_id)
        watermark = F.date_sub(F.lit(latest), self.bound_days) if latest is not None else F.lit(None).cast("date")
        flagged = batch.select(
            "sale_key",
            "source_file",
            "source_row_id",
            "sale_dt",
            F.lit(batch_id).cast("bigint").alias("arrival_batch"),
            watermark.alias("watermark_dt"),
            F.datediff(F.lit(latest).cast("date"), F.col("sale_dt")).cast("int").alias("days_behind"),
            F.coalesce(F.col("sale_dt") < watermark, F.lit(False)).alias("is_late"),
        )
        flagged.write.mode("overwrite").parquet(f"{self.out_path}/_batch={batch_id}")
        batch_latest = batch.agg(F.max("sale_dt").alias("m")).first()["m"]
        newest = max([d for d in (latest, batch_latest) if d is not None], default=None)
        spark.createDataFrame([(newest,)], "latest_dt date").write.mode("overwrite").parquet(
            f"{self.progress_path}/_batch={batch_id}"
        )

    def result(self, spark: SparkSession) -> DataFrame:
        flagged = read_if_present(spark, self.out_path)
        return spark.createDataFrame([], LATE_COLUMNS) if flagged is None else flagged.drop("_batch")


def flag_late_sales(sales: DataFrame, flagger: LateSaleFlagger, checkpoint: str, available_now: bool = True, interval: str = "1 minute"):
    """Run the late-sale flagger over a stream of sales."""
    writer = sales.writeStream.option("checkpointLocation", checkpoint).foreachBatch(flagger.write_batch)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


# CSV files arriving in a folder ------------------------------------------------------

def read_csv_folder_stream(
    spark: SparkSession, folder: str, max_files: int | None = None, named_by_folder: bool = False
) -> DataFrame:
    """The lines of CSV export files dropped into ``folder``, as a stream.

    A file is named as in ``read_csv_files``, and one micro-batch takes whole files.
    """
    reader = spark.readStream.schema(text_schema(named_by_folder)).option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return file_lines(reader.text(folder), named_by_folder)


class RawFileIngest:
    """Appends each arriving file's records to a per-file raw table, or refuses the
    file whole when any of its records is malformed. Records are put together and parsed
    as in a batch load.

    Writes replace only the partitions of the batch's files, so a replayed batch
    rewrites the same files and never doubles a row.
    """

    def __init__(self, table, refused_path: str):
        self.table = table
        self.refused_path = refused_path

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(number_lines(batch))
        unclosed = materialize(files_with_open_quote(lines))
        parsed = materialize(lines_to_raw(lines.join(unclosed, "file_name", "left_anti")))
        malformed = parsed.where("malformed").select("raw_file").distinct()
        self.table.write_files(parsed.join(malformed, "raw_file", "left_anti").select(*RAW_COLUMNS))
        refused = malformed.unionByName(unclosed.withColumnRenamed("file_name", "raw_file"))
        refused.write.mode("overwrite").parquet(f"{self.refused_path}/_batch={batch_id}")


def ingest_csv_files(stream: DataFrame, ingest: RawFileIngest, checkpoint: str, available_now: bool = True, interval: str = "1 minute"):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest.write_batch)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)
