"""Global dense rank and ntile equal Spark's single-window results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from petstar.operators.ranking import SortKey, dense_rank_global, ntile_global


@pytest.fixture(scope="module")
def values(spark):
    # Made-up values with heavy ties, NULLs and NaN across many partitions.
    return spark.range(0, 20000, numPartitions=7).select(
        F.col("id").cast("string").alias("k"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).when(F.col("id") % 89 == 0, F.lit(float("nan")))
        .otherwise((F.col("id") * 7919 % 300).cast("double")).alias("v"),
        (F.col("id") % 3).alias("w"),
    )


@pytest.mark.parametrize("keys", [
    [SortKey("v", descending=True)],
    [SortKey("v", descending=False, nulls_first=True), SortKey("w", descending=True)],
])
def test_dense_rank_matches_window(spark, values, keys):
    expected = values.withColumn("r", F.dense_rank().over(Window.orderBy(*[k.expr() for k in keys])).cast("int"))
    got = dense_rank_global(values, keys, "r")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_ranks_of_ties_null_and_nan(spark):
    rows = [("a", 5.0), ("b", 5.0), ("c", float("nan")), ("d", None), ("e", 1.0), ("e", 1.0)]
    got = dense_rank_global(spark.createDataFrame(rows, "k string, v double"), [SortKey("v")], "r")
    assert sorted((r.k, r.r) for r in got.collect()) == [("a", 2), ("b", 2), ("c", 1), ("d", 4), ("e", 3), ("e", 3)]


def test_ntile_matches_window(spark, values):
    present = values.where(F.col("v").isNotNull())
    expected = present.withColumn("t", F.ntile(5).over(Window.orderBy(F.col("v").asc(), F.col("k").asc())).cast("int"))
    got = ntile_global(values, [SortKey("v", descending=False)], "k", 5, "t").where(F.col("v").isNotNull())
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert values.where(F.col("v").isNull()).count() == ntile_global(values, [SortKey("v", descending=False)], "k", 5, "t").where("t IS NULL").count()
