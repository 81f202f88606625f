"""Graph analyses over the sales fact, as iterative DataFrame jobs.

Both work on edge lists the fact yields directly and never build product pairs:
the work per round is linear in the number of distinct (customer, store) or
(customer, product) links, however many products one customer buys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.operators.components import connected_components
from petstar.operators.lineage import materialize
from petstar.operators.ranking import SortKey, dense_rank_global
from petstar.sources.tables import StarTables


def customer_store_components(star: StarTables) -> DataFrame:
    """Connected components of the customer-store sales graph, named by their smallest
    store key. Stores sort before customers, so that the smallest node is a store."""
    links = star.fact_sales.select(F.concat(F.lit("1"), "store_key").alias("a"), F.concat(F.lit("2"), "customer_key").alias("b"))
    nodes = materialize(connected_components(links.where("a is not null and b is not null")))
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select(
        F.when(F.col("id").startswith("1"), "store").otherwise("customer").alias("node_type"),
        F.expr("substring(id, 2)").alias("node_id"),
        F.expr("substring(component, 2)").alias("component_id"),
        "component_size",
    )


def product_pagerank(star: StarTables, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """PageRank over products linked by a common customer, without product pairs.

    The weight W(p, q) is the number of customers who bought both, and w(p) is p's sum of
    weights. Weights are the same both ways, so z(p) = rank(p) / w(p) solves the symmetric
    equations w(p) z(p) - damping * sum of W(p, q) z(q) = 1, up to a common factor. They
    are solved by conjugate gradients, which need far fewer rounds than passing rank on.

    With S(c) = sum of z over the products of customer c, the sum of W(p, q) z(q) is the sum
    of S(c) - z(p) over p's customers: two aggregations a round over the links, which hold
    numbers instead of keys. Products without links spread their rank evenly, which only
    changes the common factor. Rounds go on until no rank can be wrong by more than
    ``tolerance`` of itself.
    """
    bought = star.fact_sales.select("customer_key", "product_key").where("customer_key is not null and product_key is not null")
    bought = materialize(bought.distinct())
    products = materialize(bought.select("product_key").distinct().withColumn("_p", F.monotonically_increasing_id()))
    baskets = bought.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_k")).where("_k > 1")
    baskets = materialize(baskets.withColumn("_c", F.monotonically_increasing_id()))
    sized = materialize(bought.join(baskets, "customer_key").join(products, "product_key").select("_c", "_p", "_k"))
    links = sized.select("_c", "_p")

    w, z, left, way, product = (F.col(c) for c in ("_w", "_z", "_left", "_way", "_product"))
    state = sized.groupBy("_p").agg(F.sum(F.col("_k") - 1).cast("double").alias("_w"), F.count(F.lit(1)).alias("_m"))
    state = materialize(state.select("*", F.lit(0.0).alias("_z"), F.lit(1.0).alias("_left"), (1 / w).alias("_way")))
    while not state.isEmpty():
        per_customer = links.join(state.select("_p", "_way"), "_p").groupBy("_c").agg(F.sum("_way").alias("_s"))
        received = links.join(per_customer, "_c").groupBy("_p").agg(F.sum("_s").alias("_in"))
        state = state.join(received, "_p").withColumn("_product", w * way - damping * (F.col("_in") - F.col("_m") * way))
        state = materialize(state.drop("_in"))
        before = state.agg(F.sum(left * left / w).alias("size"), F.sum(way * product).alias("along")).first()
        step = before["size"] / before["along"]
        state = state.withColumns({"_z": z + step * way, "_left": left - step * product})
        after = state.agg(F.sum(left * left / w).alias("size"), F.max(F.abs(left) / w).alias("worst"), F.min("_z").alias("least")).first()
        if after["worst"] <= tolerance * (1 - damping) * after["least"]:
            break
        state = state.withColumn("_way", left / w + after["size"] / before["size"] * way).drop("_product")

    ranks = products.join(state.select("_p", (w * z).alias("_rank")), "_p", "left")
    ranks = materialize(ranks.select("product_key", F.coalesce("_rank", F.lit(1.0)).alias("_rank")))
    total = ranks.agg(F.sum("_rank")).first()[0] or 1.0
    return dense_rank_global(
        ranks.select("product_key", (F.col("_rank") / total).alias("pagerank")),
        [SortKey("pagerank", descending=True), SortKey("product_key", descending=False)],
        "rank_position",
    )
