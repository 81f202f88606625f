"""Reliable intermediate results in the folder that every executor shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from petstar.operators.lineage import materialize, shuffles_removed


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine (``local[...]``) may leave it unset and gets a new
    temporary folder; a cluster must name one that all executors can reach.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        named = tempfile.mkdtemp(prefix="petstar-shared-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(named)
    return named.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no earlier run has used."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so later steps neither
    repeat its work nor depend on the executors that did it."""
    shared_folder(df.sparkSession)
    return materialize(df)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``settled``, but as compressed Parquet: for wide or long tables."""
    path = new_folder(df.sparkSession, purpose)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
