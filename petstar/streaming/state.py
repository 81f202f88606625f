"""Where streams keep their progress, and a replay-safe keyed result table.

``KeyedLog`` is the sink for aggregates in update mode. Each micro-batch writes
its changed rows to its own folder ``_batch=<id>``, replacing that folder if the
batch is replayed after a failure, so a replay never doubles a row. The current
result is, per key, the row of the highest batch: a grouped ``max_by`` over the
log, computed by Spark on read. Writes are proportional to the changed keys, not
to the whole result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petstar.sources.tables import read_if_present


def stream_root(spark: SparkSession) -> str:
    """The shared folder for stream checkpoints and outputs.

    ``spark.sql.streaming.checkpointLocation`` when the session sets it, else the
    session's checkpoint folder, else ``<warehouse>/petstar/_streams``.
    """
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if configured:
        return configured.rstrip("/")
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/petstar-streams"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/petstar/_streams"


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder per (job, source): a restart of the same job on the same source
    finds its checkpoint; another source never shares it."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{stream_root(spark)}/{job}-{tag}"


@dataclass(frozen=True)
class KeyedLog:
    """A result table keyed by ``keys``, written one micro-batch folder at a time."""

    path: str
    keys: tuple[str, ...]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The latest row of every key; empty (with ``schema``) before any batch."""
        columns: Sequence[str] = schema.fieldNames()
        log = read_if_present(spark, self.path)
        if log is None:
            return spark.createDataFrame([], schema)
        values = [c for c in columns if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col("_batch")).alias("_row")
        )
        return latest.select(*[F.col(c) if c in self.keys else F.col("_row")[c].alias(c) for c in columns])
