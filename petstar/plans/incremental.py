"""Incremental loads: new CSV export files into the raw table, and a batch of raw
rows merged into an existing star.

Both only add: raw rows and fact rows arrive per source file (a file is in the
table entirely or not at all), dimension rows per new key. Reruns, including
reruns after a stop part-way, add nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.operators.lineage import materialize
from petstar.plans import marts as M
from petstar.plans import star as S
from petstar.plans.ingest import raw_from_csv_lines
from petstar.sinks.incremental import FileTable, KeyTable
from petstar.sinks.tables import TableTarget
from petstar.sources.schema import RAW_SCHEMA
from petstar.sources.tables import StarTables

DIMENSIONS = ("dim_customer", "dim_seller", "dim_supplier", "dim_product", "dim_store", "dim_date")


def raw_file_table(path: str) -> FileTable:
    """The raw sale table stored per export file."""
    return FileTable(path, "raw_file", RAW_SCHEMA)


def load_new_csv_files(raw: FileTable, lines: DataFrame) -> DataFrame:
    """Append the records of files whose name is not yet a raw_file of the table.

    A malformed record fails the load before any partition is replaced. Returns the
    whole raw table after the load.
    """
    spark = lines.sparkSession
    loaded = raw.loaded_files(spark).withColumnRenamed("raw_file", "file_name")
    arrived = materialize(lines.select("file_name").distinct().join(F.broadcast(loaded), "file_name", "left_anti"))
    if not arrived.isEmpty():
        raw.write_files(raw_from_csv_lines(lines.join(F.broadcast(arrived), "file_name", "left_semi")))
    return raw.read(spark)


@dataclass(frozen=True)
class AppendableStar:
    """A star whose dimensions take new keys and whose fact takes new files."""

    dims: dict[str, KeyTable]
    fact: FileTable

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.fact.read(spark) if name == "fact_sales" else self.dims[name].read(spark)


def merge_batch(star: AppendableStar, batch: DataFrame, in_file_order: bool = False) -> DataFrame:
    """Merge raw rows into the star: dimensions first (new keys only), then the
    fact rows of source files the fact does not hold yet. ``in_file_order`` tells that the
    batch has the rows of a file together.

    Returns table_name, rows_before, rows_inserted, rows_after per star table.
    """
    spark = batch.sparkSession
    names = list(DIMENSIONS) + ["fact_sales"]
    before = {n: star.read(spark, n).count() for n in names}
    for name in DIMENSIONS:
        star.dims[name].insert_new_keys(S.BUILDERS[name](batch))
    fact = S.build_fact_sales(batch)
    star.fact.append_new_files(fact.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in star.fact.schema.fields]), in_file_order)
    rows = []
    for n in names:
        after = star.read(spark, n).count()
        rows.append((n, before[n], after - before[n], after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_inserted bigint, rows_after bigint")


SUMMED_KEYS = ("product_key", "customer_key", "date_key", "store_key", "supplier_key")


class IncrementalWarehouse:
    """The raw table, the star and the marts, kept up to date as CSV exports arrive.

    Besides the star, the sums that the marts are made of are stored per source file and
    key. New files add their own sums; the marts then merge sums instead of reading all
    sales again. Every table takes a file whole or not at all and asks for itself which
    files it lacks, so a run after a stop continues where the last one ended.
    """

    def __init__(self, spark: SparkSession, root: str, target: TableTarget):
        self.spark, self.target = spark, target
        self.raw = raw_file_table(f"{root}/raw_mock_data")
        schemas = {name: df.schema for name, df in S.star_tables(spark.createDataFrame([], RAW_SCHEMA)).items()}
        dims = {name: KeyTable(f"{root}/{name}", schemas[name].names[0], schemas[name]) for name in DIMENSIONS}
        fact = FileTable(f"{root}/fact_sales", "source_file", schemas["fact_sales"])
        self.star = AppendableStar(dims, fact)
        no_sales = fact.read(spark).limit(0)
        self.sums = {key: FileTable(f"{root}/sums_by_{key}", "source_file", M.sums_by_key(no_sales, "source_file", key).schema) for key in SUMMED_KEYS}

    def _row_counts(self) -> dict[tuple[str, str], int]:
        spark, marts = self.spark, M.MART_ORDER
        counts = {("raw", "raw_mock_data"): self.raw.read(spark).count()}
        counts |= {("star", name): self.star.read(spark, name).count() for name in S.STAR_ORDER}
        return counts | {("mart", name): self.target.read(spark, name).count() if self.target.exists(spark, name) else 0 for name in marts}

    def _add_sums(self) -> None:
        sales = self.star.fact.read(self.spark)
        for key, table in self.sums.items():
            known = table.loaded_files(self.spark)
            missing = materialize(self.star.fact.loaded_files(self.spark).join(F.broadcast(known), "source_file", "left_anti"))
            if not missing.isEmpty():
                table.write_files(M.sums_by_key(sales.join(F.broadcast(missing), "source_file", "left_semi"), "source_file", key))

    def unmerged(self) -> DataFrame:
        """The raw rows of files that the sales fact does not hold. All star tables read them,
        so only the names of files are sent around, never the rows."""
        known = materialize(self.star.fact.loaded_files(self.spark).withColumnRenamed("source_file", "raw_file"))
        return self.raw.read(self.spark).join(F.broadcast(known), "raw_file", "left_anti")

    def tables(self) -> StarTables:
        """The star as it is stored, with its sums."""
        stored = {name: self.star.read(self.spark, name) for name in S.STAR_ORDER}
        return StarTables(**stored, stored_sums={key: table.read(self.spark) for key, table in self.sums.items()})

    def refresh(self, lines: DataFrame | None = None) -> DataFrame:
        """Load the files of ``lines`` that are new and bring every table up to date.

        Returns ``stage``, ``table_name``, ``rows_before`` and ``rows_after``. A malformed
        record stops the run before any table changes. Without lines, the star and the
        marts take what the raw table already has.
        """
        before = self._row_counts()
        if lines is not None:
            load_new_csv_files(self.raw, lines)
        merge_batch(self.star, self.unmerged(), in_file_order=True)
        self._add_sums()
        M.run_marts_job(self.tables(), self.target)
        rows = [(*table, before[table], after) for table, after in self._row_counts().items()]
        return self.spark.createDataFrame(rows, "stage string, table_name string, rows_before bigint, rows_after bigint")
