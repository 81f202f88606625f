"""Names so alike that they may be one business entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.operators.lineage import materialize
from petstar.sources.tables import StarTables


def compared_name(name: Column) -> Column:
    """Lower case, without spaces at the ends, and single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def name_pieces(name: Column) -> Column:
    """The distinct texts of three neighbouring characters; a shorter name is its own piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(3))))


def similar_names(names: DataFrame, similarity: float = 0.7) -> DataFrame:
    """All pairs (a, b, similarity) with a < b of the distinct texts in ``name`` whose
    pieces overlap enough: common pieces, divided by those that at least one has.

    Two such names share a piece among the rarest few of each, so only names that meet in
    one of these are compared, and pieces that very many names have bring none together
    unless a name consists of little else. No pair above the threshold is lost.

    Names carry their pieces to where they meet and are compared there, and only alike ones
    are kept. So no task holds the pairs that it compares, many more than those it finds.
    """
    single = materialize(names.select("name").distinct().select("name", F.explode(name_pieces(F.col("name"))).alias("piece")))
    counts = single.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ranked = single.join(counts, "piece").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("ranked"))
    size = F.size("ranked")
    rare = F.slice("ranked", F.lit(1), size - F.ceil(size * similarity - 1e-9).cast("int") + 1)
    keys = ranked.select("name", F.col("ranked.piece").alias("pieces"), F.explode(rare.getField("piece")).alias("piece"))
    a, b = (keys.select("piece", F.col("name").alias(x), F.col("pieces").alias(f"_{x}"), F.size("pieces").alias(f"_n{x}")) for x in "ab")
    alike = (F.col("a") < F.col("b")) & (F.least("_na", "_nb") >= F.greatest("_na", "_nb") * similarity - 1e-9)
    met = a.join(b, "piece").where(alike).withColumn("_common", F.size(F.array_intersect("_a", "_b")))
    found = met.select("a", "b", (F.col("_common") / (F.col("_na") + F.col("_nb") - F.col("_common"))).alias("similarity"))
    return found.where(F.col("similarity") >= similarity - 1e-12).distinct()


def similar_partner_names(star: StarTables, similarity: float = 0.7) -> DataFrame:
    """Pairs of stores, and pairs of suppliers, with alike names; equal names included."""
    found = None
    for kind, dim in (("store", star.dim_store), ("supplier", star.dim_supplier)):
        rows = dim.select(F.col(f"{kind}_key").alias("key"), F.col(f"{kind}_name").alias("as_stored"))
        rows = materialize(rows.withColumn("name", compared_name(F.col("as_stored"))).where("name <> ''"))
        one, other = (rows.select(F.col("name").alias(x), F.col("key").alias(f"key_{x}"), F.col("as_stored").alias(f"name_{x}")) for x in "ab")
        different = similar_names(rows, similarity).join(one, "a").join(other, "b")
        equal = one.join(other, F.col("a") == F.col("b")).where("key_a < key_b").withColumn("similarity", F.lit(1.0))
        swapped = F.col("key_a") > F.col("key_b")
        pairs = different.select("key_a", "key_b", "name_a", "name_b", "similarity").unionByName(equal.drop("a", "b")).select(
            F.lit(kind).alias("kind"),
            F.least("key_a", "key_b").alias("key_a"),
            F.greatest("key_a", "key_b").alias("key_b"),
            F.when(swapped, F.col("name_b")).otherwise(F.col("name_a")).alias("name_a"),
            F.when(swapped, F.col("name_a")).otherwise(F.col("name_b")).alias("name_b"),
            "similarity",
        )
        found = pairs if found is None else found.unionByName(pairs)
    return found
