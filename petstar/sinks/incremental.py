"""Append-only tables that take new files and new keys without rewriting old rows.

``FileTable`` stores rows partitioned by their source file and writes with dynamic
partition overwrite: a load replaces only the partitions of the files it carries,
each partition folder appears whole when the job commits (or not at all if it
fails), and a rerun after a stop rewrites exactly the files that are still new.
Rows of files loaded earlier are never touched.

``KeyTable`` holds dimension rows; new keys are found with an anti join against
the keys already stored and appended, so a rerun, or a rerun after a partly
committed append, inserts only what is still missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petstar.operators.lineage import materialize
from petstar.sources.tables import read_if_present


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a table holds; no rows only if it has no folder yet."""
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found.select(*schema.fieldNames())


@dataclass(frozen=True)
class FileTable:
    """Rows partitioned by the column naming their source file."""

    path: str
    file_column: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return _stored(spark, self.path, self.schema)

    def loaded_files(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).select(self.file_column).distinct()

    def write_files(self, rows: DataFrame, in_file_order: bool = False) -> None:
        """Replace the partitions of the files in ``rows`` (only those). Rows are brought
        together by file, and a large file is split over several tasks.

        With ``in_file_order``, rows are written where they are instead of being shuffled:
        for tables whose rows of one file lie together. In others, that makes more and
        smaller Parquet files.
        """
        rows = rows.select(*self.schema.fieldNames())
        (
            (rows if in_file_order else rows.hint("rebalance", self.file_column))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(self.file_column)
            .parquet(self.path)
        )

    def append_new_files(self, rows: DataFrame, in_file_order: bool = False) -> int:
        """Add the rows of files not yet in the table; returns the number of new files.

        The set of new files is decided once and stored, from the table as it is before
        the write (the write replaces partitions of the folder it reads).
        """
        loaded = self.loaded_files(rows.sparkSession)
        new_files = materialize(rows.select(self.file_column).distinct().join(F.broadcast(loaded), self.file_column, "left_anti"))
        count = new_files.count()
        if count:
            self.write_files(rows.join(F.broadcast(new_files), self.file_column, "left_semi"), in_file_order)
        return count


@dataclass(frozen=True)
class KeyTable:
    """Rows unique on ``key``, appended only for keys not yet stored."""

    path: str
    key: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return _stored(spark, self.path, self.schema)

    def insert_new_keys(self, rows: DataFrame) -> None:
        """Append the rows whose key is not stored yet, cast to the table's types."""
        spark = rows.sparkSession
        existing = self.read(spark).select(self.key)
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        typed.join(existing, self.key, "left_anti").write.mode("append").parquet(self.path)
