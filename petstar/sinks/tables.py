"""Writing whole tables so that a reader sees the old or the new version, never half.

``CatalogTarget`` writes every new version of a table to its own folder
``<root>/<table>/run=<run_id>`` and only then points the catalog table at it
(``ALTER TABLE ... SET LOCATION``; a table that is partitioned or has new columns is
registered anew instead, and is missing for that moment). A job stopped part-way leaves folders nobody points at; the
next run writes fresh folders and repoints, so a rerun equals a clean run. Old
version folders are kept: their retention is the table owner's choice, not the
writer's.

``JdbcTarget`` overwrites a table in a JDBC database and passes table creation
options (for example a storage engine clause) through to the ``CREATE TABLE``.
"""

from __future__ import annotations

import re
import time
from concurrent.futures import ThreadPoolExecutor
import uuid
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


class TableTarget(Protocol):
    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the table as now stored."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The current version of table ``name``."""

    def exists(self, spark: SparkSession, name: str) -> bool:
        """Whether table ``name`` has been published."""


@dataclass
class CatalogTarget:
    """Parquet tables under ``root``, published through the session catalog."""

    root: str
    database: str | None = None
    run_id: str = field(default_factory=new_run_id)

    def _qualified(self, name: str) -> str:
        if not _NAME.match(name):
            raise ValueError(f"not a plain table name: {name!r}")
        return f"{self.database}.{name}" if self.database else name

    def version_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/run={self.run_id}"

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = self.version_path(name)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._point(df, name, path, partition_by)
        return self.read(df.sparkSession, name)

    def _point(self, df: DataFrame, name: str, path: str, partition_by: tuple[str, ...]) -> None:
        spark = df.sparkSession
        table = self._qualified(name)
        if not partition_by and spark.catalog.tableExists(table) and spark.table(table).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        # New columns need a new definition, and so do partitions, which each keep a
        # location of their own. Dropping an external table never touches its files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        if not partition_by:
            spark.catalog.createTable(table, path=path, source="parquet")
            return
        # Declared schema, so partition values keep the written type instead of one
        # guessed from folder names.
        data_cols = [f for f in df.schema.fields if f.name not in partition_by]
        part_cols = [df.schema[c] for c in partition_by]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_cols)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE {table}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self._qualified(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self._qualified(name))


@dataclass
class JdbcTarget:
    """Tables in a JDBC database, replaced with ``mode('overwrite')``.

    ``create_table_options`` is appended to the generated ``CREATE TABLE`` (for
    example ``ENGINE = MergeTree() ORDER BY tuple()``). ``num_partitions`` bounds
    the number of parallel connections used for writing.

    ``read_bounds`` names, per table, a numeric, date or timestamp column with its lowest
    and highest value and the number of ranges to read at once. The bounds only divide the
    work: rows beyond them, or without a value, are read too.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    create_table_options: str | None = None
    num_partitions: int | None = None
    read_bounds: dict[str, tuple[str, object, object, int]] = field(default_factory=dict)

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        writer = df.write.format("jdbc").mode("overwrite").option("url", self.url).option("dbtable", name)
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        if self.create_table_options:
            writer = writer.option("createTableOptions", self.create_table_options)
        if self.num_partitions:
            writer = writer.option("numPartitions", str(self.num_partitions))
        writer.save()
        return self.read(df.sparkSession, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self.read_options(name)).load()

    def read_options(self, name: str) -> dict[str, str]:
        options = {**self.properties, "url": self.url, "dbtable": name}
        if name in self.read_bounds:
            column, lowest, highest, ranges = self.read_bounds[name]
            options |= {"partitionColumn": column, "lowerBound": str(lowest), "upperBound": str(highest), "numPartitions": str(ranges)}
        return options

    def exists(self, spark: SparkSession, name: str) -> bool:
        try:
            self.read(spark, name).schema
            return True
        except Exception:
            return False


def write_counted(spark: SparkSession, tables: dict[str, DataFrame], target: TableTarget, parallel: bool = True) -> DataFrame:
    """Write each table and return (table_name, row_count) of what was written.

    Rows are counted while they are written (an observed metric of the write job),
    so no table is read again to count it. The tables are independent, so their
    write jobs are submitted together: small dimension jobs run beside the large
    fact job instead of leaving cores idle between them.
    """

    def write_one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        seen = Observation(f"rows_{name}")
        target.write(df.observe(seen, F.count(F.lit(1)).alias("rows")), name)
        return name, int(seen.get["rows"])

    items = list(tables.items())
    if parallel and len(items) > 1:
        with ThreadPoolExecutor(max_workers=len(items)) as pool:
            counts = list(pool.map(write_one, items))
    else:
        counts = [write_one(item) for item in items]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
