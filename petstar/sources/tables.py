"""Reading the raw table and the star tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import TYPE_CHECKING

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

if TYPE_CHECKING:
    from petstar.sinks.tables import TableTarget

STAR_TABLES = (
    "dim_customer",
    "dim_seller",
    "dim_supplier",
    "dim_product",
    "dim_store",
    "dim_date",
    "fact_sales",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet files under ``path``, or None if there is no such folder yet. Any other
    failure to read is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class StarTables:
    """The star as lazily scanned DataFrames; each consumer prunes its own columns."""

    fact_sales: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_supplier: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_date: DataFrame
    # Sales already summed per file and key, by key column (see petstar.plans.marts).
    stored_sums: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "StarTables":
        return cls(**{t: read_table(spark, root, t) for t in STAR_TABLES})

    @classmethod
    def stored_in(cls, spark: SparkSession, target: TableTarget) -> "StarTables":
        """The star as published to a catalog or a database."""
        return cls(**{t: target.read(spark, t) for t in STAR_TABLES})
