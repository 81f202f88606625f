"""Intermediate results in storage that outlives the executors.

A table that several steps read, or a round of an iterative job, is computed once and
kept in the session's checkpoint folder (``spark.checkpoint.dir``). Later steps neither
repeat its work nor depend on the executors that did it, and plans stay short.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in here delete their shuffle files when they end, instead of
    when the garbage collector notices. For queries whose result is stored: nothing
    reads those files again, and a job of many steps needs the disk of its largest one."""
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


def materialize(df: DataFrame) -> DataFrame:
    """``df``, computed now and kept in the checkpoint folder.

    A session on one machine may leave the folder unset and gets a new temporary one; a
    cluster must name one that all executors share.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="petstar-checkpoints-"))
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)
