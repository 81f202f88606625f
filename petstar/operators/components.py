"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.operators.lineage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links`` (a, b).

    Large-star and small-star steps in turn: each id links its larger neighbours to its
    smallest one, then its smaller ones, until every id hangs on its component's
    smallest. Ids are numbers or text. The rounds grow with the logarithm of the largest component, and a hub's
    links are only ever aggregated, never listed.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialize(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("_m"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("_m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("_m").alias("b"))
        stepped = materialize(smaller.where("a <> b").distinct())
        # Done when every id has one link and no id that is linked to has links itself.
        unsettled = stepped.join(stepped.select(F.col("a").alias("b")).distinct(), "b", "left_semi").limit(1).count()
        if not unsettled and stepped.count() == stepped.select("a").distinct().count():
            break
        edges = stepped
    roots = stepped.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return stepped.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
