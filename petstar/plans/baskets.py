"""Market-basket analysis: products bought by the same customers.

A customer's basket is every product of its sale lines (rows with both keys). Customers
list the pairs of their products, those with very many products in blocks over several
tasks; per-product and total customer counts are aggregations over the same distinct links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.operators.cooccurrence import co_occurrence_counts, numbered_co_occurrence
from petstar.operators.lineage import materialize
from petstar.operators.ranking import SortKey, dense_rank_global
from petstar.operators.recommend import best_new_items
from petstar.sources.tables import StarTables

MIN_COMMON_CUSTOMERS = 5


def product_co_purchase_pairs(star: StarTables, min_customers: int = MIN_COMMON_CUSTOMERS) -> DataFrame:
    """Unordered product pairs (product_a < product_b) bought by at least
    ``min_customers`` common customers, with support and lift.

    support = customers_both / all customers of the fact; lift = customers_both *
    all customers / (customers of a * customers of b).
    """
    fact = star.fact_sales
    links = materialize(fact.select("customer_key", "product_key").where(
        F.col("customer_key").isNotNull() & F.col("product_key").isNotNull()
    ).distinct())
    per_product = links.groupBy("product_key").agg(F.count(F.lit(1)).alias("_customers"))
    # A pair cannot have more common customers than either product has customers,
    # so products below the bound are left out of the pair count (exact pruning).
    frequent = per_product.where(F.col("_customers") >= min_customers).select("product_key")
    pairs = co_occurrence_counts(links.join(frequent, "product_key"), "customer_key", "product_key", at_least=min_customers)
    # One-row aggregate: broadcasting it is bounded.
    total = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.lit(1).alias("_x"))
        .agg(F.count(F.lit(1)).alias("_all"))
        .withColumn("_one", F.lit(1))
    )
    a = per_product.select(F.col("product_key").alias("item_a"), F.col("_customers").alias("_ca"))
    b = per_product.select(F.col("product_key").alias("item_b"), F.col("_customers").alias("_cb"))
    both = F.col("n_common").cast("double")
    return (
        pairs.join(a, "item_a")
        .join(b, "item_b")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select(
            F.col("item_a").alias("product_a"),
            F.col("item_b").alias("product_b"),
            F.col("n_common").alias("customers_both"),
            (both / F.col("_all")).alias("support"),
            (both * F.col("_all") / (F.col("_ca").cast("double") * F.col("_cb"))).alias("lift"),
        )
    )


def product_recommendations(star: StarTables, top: int = 10) -> DataFrame:
    """Per customer the ``top`` products not bought yet that fit their purchases best.

    Two products are as similar as the customers who bought both are many, over the
    geometric mean of each one's customers. A product's score is the sum of its
    similarities to what the customer has bought.
    """
    bought = star.fact_sales.select("customer_key", "product_key").where("customer_key is not null and product_key is not null")
    bought = materialize(bought.distinct())
    customers = materialize(dense_rank_global(bought.select("customer_key").distinct(), [SortKey("customer_key", descending=False)], "_basket"))
    products = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("_n"))
    products = materialize(dense_rank_global(products, [SortKey("product_key", descending=False)], "_item"))
    links = bought.join(customers, "customer_key").join(products, "product_key")
    links = materialize(links.select(F.col("_basket").cast("long"), F.col("_item").cast("long")))

    a, b = (products.select(F.col("_item").cast("long").alias(f"_{x}"), F.col("_n").alias(f"_n{x}")) for x in "ab")
    pairs = numbered_co_occurrence(links).join(a, "_a").join(b, "_b")
    similarity = (F.col("_n") / F.sqrt(F.col("_na").cast("double") * F.col("_nb"))).alias("_similarity")
    similar = materialize(pairs.select("_a", "_b", similarity))
    both_ways = similar.toDF("_from", "_item", "_similarity").unionByName(similar.toDF("_item", "_from", "_similarity"))
    best = best_new_items(links, both_ways, top)
    return best.join(customers, "_basket").join(products, "_item").select(
        "customer_key", F.col("rank_position").cast("int").alias("rank_position"), "product_key", F.col("_score").alias("score")
    )
