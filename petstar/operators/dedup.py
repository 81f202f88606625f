"""One row per key with a deterministic survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, every attribute from one single row: the smallest version.

    Most rows repeat a version of their key, so the distinct versions are taken first: a
    hash aggregate that shrinks the rows inside each map task, hot keys included. Only
    the few versions of a key are then compared, as whole structs, so attributes are
    never mixed between rows and NULLs are kept as they are. The survivor is the same
    for any partitioning of the input.
    """
    versions = df.select(key, *attrs).distinct()
    smallest = F.min(F.struct(*attrs)).alias("_row")
    return versions.groupBy(key).agg(smallest).select(key, *[F.col("_row")[a].alias(a) for a in attrs])
