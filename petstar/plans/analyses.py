"""Further analyses over the star: sellers, category and store trends, geography,
customer value, catalog checks and roll-ups.

The pattern is the marts': aggregate the fact on its own keys first (partial
aggregation absorbs hot keys before any shuffle), then join the much smaller
per-key result to the dimensions it needs, then aggregate again on the report's
grain. Distinct counts are a second aggregation over a (group, item) aggregate,
never an Expand over the raw rows. Windows only run over calendar-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.money import exact_avg, exact_sum
from petstar.operators.lineage import materialize
from petstar.operators.ranking import SortKey, dense_rank_global, desc, ntile_global
from petstar.operators.totals import attach_group_total
from petstar.plans import marts as M
from petstar.sources.tables import StarTables


def _rev_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Per keys: exact revenue (decimal) and row count."""
    return df.groupBy(*keys).agg(exact_sum("sale_total_price_num").alias("_rev"), F.count(F.lit(1)).alias("_rows"))


def mart_seller_sales(star: StarTables) -> DataFrame:
    """Per seller: revenue, sale lines, distinct customers served, dense revenue rank."""
    pairs = _rev_rows(star.fact_sales, "seller_key", "customer_key")
    per_seller = pairs.groupBy("seller_key").agg(
        F.sum("_rev").alias("_rev"),
        F.sum("_rows").alias("_rows"),
        F.count("customer_key").alias("customers_count"),
    )
    s = star.dim_seller.select("seller_key", "first_name", "last_name", "country")
    out = per_seller.join(s, "seller_key", "left").select(
        "seller_key",
        "first_name",
        "last_name",
        "country",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
        F.col("customers_count").cast("bigint").alias("customers_count"),
    )
    return dense_rank_global(out, [desc("total_revenue")], "seller_rank")


def _dated(star: StarTables, per_day: DataFrame) -> DataFrame:
    """Attach year and month; rows whose date_key is NULL or unmatched drop out."""
    d = star.dim_date.select(F.col("date_key").cast("int").alias("date_key"), "year", "month")
    return per_day.join(d, "date_key", "inner")


def category_month_revenue(star: StarTables) -> DataFrame:
    by_product_day = _rev_rows(star.fact_sales.where(F.col("date_key").isNotNull()), "product_key", "date_key")
    p = star.dim_product.select("product_key", "category")
    rows = _dated(star, by_product_day).join(p, "product_key", "left")
    per_cell = rows.groupBy("category", "year", "month").agg(F.sum("_rev").alias("_rev"), F.sum("_rows").alias("_rows"))
    # One row per category and month: the month totals are a small aggregate.
    with_total = attach_group_total(per_cell, ["year", "month"], F.col("_rev"), "_month_rev")
    return with_total.select(
        "category",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
        F.try_divide(F.col("_rev").cast("double"), F.when(F.col("_month_rev") != 0, F.col("_month_rev").cast("double"))).alias(
            "share_of_month"
        ),
    )


def store_month_running_revenue(star: StarTables) -> DataFrame:
    by_store_day = _rev_rows(star.fact_sales.where(F.col("date_key").isNotNull()), "store_key", "date_key")
    per_month = (
        _dated(star, by_store_day).groupBy("store_key", "year", "month").agg(F.sum("_rev").alias("_rev"))
    )
    # At most twelve rows per (store, year) partition.
    ytd = Window.partitionBy("store_key", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "store_key",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("_rev").cast("double").alias("revenue"),
        F.sum("_rev").over(ytd).cast("double").alias("ytd_revenue"),
    )


def cross_border_sales(star: StarTables) -> DataFrame:
    pairs = _rev_rows(star.fact_sales, "customer_key", "store_key")
    c = star.dim_customer.select("customer_key", F.col("country").alias("customer_country"))
    s = star.dim_store.select("store_key", F.col("country").alias("store_country"))
    rows = pairs.join(c, "customer_key", "left").join(s, "store_key", "left")
    out = rows.groupBy("customer_country", "store_country").agg(F.sum("_rev").alias("_rev"), F.sum("_rows").alias("_rows"))
    return out.select(
        "customer_country",
        "store_country",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
        # Equality is NULL when either side is NULL, which is the wanted answer.
        (F.col("customer_country") == F.col("store_country")).alias("is_domestic"),
    )


def pet_type_category_affinity(star: StarTables) -> DataFrame:
    pairs = _rev_rows(star.fact_sales, "customer_key", "product_key")
    c = star.dim_customer.select("customer_key", "pet_type")
    p = star.dim_product.select("product_key", "pet_category")
    rows = pairs.join(c, "customer_key", "left").join(p, "product_key", "left")
    per_customer = rows.groupBy("pet_type", "pet_category", "customer_key").agg(
        F.sum("_rev").alias("_rev"), F.sum("_rows").alias("_rows")
    )
    cells = per_customer.groupBy("pet_type", "pet_category").agg(
        F.sum("_rows").alias("_rows"), F.count("customer_key").alias("_customers"), F.sum("_rev").alias("_rev")
    )
    with_total = attach_group_total(cells, "pet_type", F.col("_rows"), "_type_rows")
    return with_total.select(
        "pet_type",
        "pet_category",
        F.col("_rows").cast("bigint").alias("sales_count"),
        F.col("_customers").cast("bigint").alias("customers_count"),
        F.col("_rev").cast("double").alias("revenue"),
        (F.col("_rows") / F.col("_type_rows")).cast("double").alias("share_of_pet_type"),
    )


def customer_measures(star: StarTables) -> DataFrame:
    """Last sale date, days since, days with sales and money per customer."""
    by_day = _rev_rows(star.fact_sales, "customer_key", "sale_dt")
    per_customer = materialize(by_day.groupBy("customer_key").agg(
        F.max("sale_dt").alias("last_sale_dt"),
        F.count("sale_dt").alias("frequency"),
        F.sum("_rev").alias("_rev"),
    ))
    # The latest sale date of all is a one-row aggregate, broadcast to every customer.
    latest = per_customer.agg(F.max("last_sale_dt").alias("_latest")).withColumn("_one", F.lit(1))
    return per_customer.withColumn("_one", F.lit(1)).join(F.broadcast(latest), "_one").select(
        "customer_key",
        "last_sale_dt",
        F.datediff("_latest", "last_sale_dt").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("_rev").cast("double").alias("monetary"),
    )


def customer_rfm(star: StarTables) -> DataFrame:
    """Recency, frequency and money per customer with quintile scores (5 = best)."""
    scored = customer_measures(star)
    for score, key in (
        ("r_score", SortKey("recency_days", descending=True)),
        ("f_score", SortKey("frequency", descending=False)),
        ("m_score", SortKey("monetary", descending=False)),
    ):
        scored = materialize(ntile_global(scored, [key], "customer_key", 5, score))
    return scored


def top3_products_per_category(star: StarTables, n: int = 3) -> DataFrame:
    """The n best-selling products of every category.

    The filter on a row number lets Spark keep only the first n rows of each
    category inside every map task before the shuffle (a window group limit), so a
    category with millions of products sends n rows per task, not all of them.
    """
    values = M.product_sales(star).select(
        F.col("product_category").alias("category"),
        "product_key",
        "product_name",
        F.col("_qty").cast("bigint").alias("total_quantity_sold"),
        F.col("_rev").cast("double").alias("total_revenue"),
    )
    w = Window.partitionBy("category").orderBy(
        F.col("total_quantity_sold").desc_nulls_last(), F.col("total_revenue").desc_nulls_last(), F.col("product_key").asc()
    )
    ranked = values.withColumn("rank_in_category", F.row_number().over(w)).where(F.col("rank_in_category") <= n)
    return ranked.select(
        "category",
        F.col("rank_in_category").cast("int").alias("rank_in_category"),
        "product_key",
        "product_name",
        "total_quantity_sold",
        "total_revenue",
    )


def price_deviation(star: StarTables) -> DataFrame:
    """Sale-time against catalog price per product.

    Sales are counted per (product, sale price) first: a product is sold at a few
    prices, so the join to the catalog sees a handful of rows per product however hot
    the product is.
    """
    by_price = star.fact_sales.groupBy("product_key", "product_price_num").agg(F.count(F.lit(1)).alias("_n"))
    p = star.dim_product.select("product_key", F.col("product_price_num").alias("_catalog"))
    j = by_price.join(p, "product_key", "inner")
    sale, cat = F.col("product_price_num"), F.col("_catalog")
    priced = sale.isNotNull() & cat.isNotNull() & ~F.isnan(sale) & ~F.isnan(cat)
    diff = F.when(priced, F.abs(sale - cat))
    n = F.when(priced, F.col("_n"))
    agg = j.groupBy("product_key").agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("priced_sales"),
        F.coalesce(F.sum(F.when(diff > 0.005, F.col("_n"))), F.lit(0)).alias("deviating_sales"),
        F.sum(diff * F.col("_n")).alias("_sum_diff"),
        F.max(diff).alias("max_abs_deviation"),
    )
    return agg.select(
        "product_key",
        F.col("priced_sales").cast("bigint").alias("priced_sales"),
        F.col("deviating_sales").cast("bigint").alias("deviating_sales"),
        exact_avg("_sum_diff", "priced_sales").alias("avg_abs_deviation"),
        "max_abs_deviation",
    )


def sale_total_mismatch(star: StarTables) -> DataFrame:
    f = star.fact_sales
    q, p, t = F.col("sale_quantity_int"), F.col("product_price_num"), F.col("sale_total_price_num")
    expected = F.round(p.try_cast("decimal(30,10)") * q, 2).cast("double")
    return f.where(q.isNotNull() & p.isNotNull() & t.isNotNull() & (F.abs(t - q * p) > 0.005)).select(
        "sale_key", "source_file", "source_row_id", "sale_quantity_int", "product_price_num", "sale_total_price_num",
        expected.alias("expected_total"),
    )


def sales_outside_product_life(star: StarTables) -> DataFrame:
    f = star.fact_sales.where(F.col("sale_dt").isNotNull()).select("sale_key", "product_key", "sale_dt")
    p = star.dim_product.select("product_key", "product_release_dt", "product_expiry_dt").where(
        F.col("product_release_dt").isNotNull() | F.col("product_expiry_dt").isNotNull()
    )
    d = F.col("sale_dt")
    before = d < F.col("product_release_dt")
    after = d > F.col("product_expiry_dt")
    return (
        f.join(p, "product_key", "inner")
        .where(before | after)
        .select(
            "sale_key",
            "product_key",
            "sale_dt",
            "product_release_dt",
            "product_expiry_dt",
            F.when(before, F.lit("before_release")).otherwise(F.lit("after_expiry")).alias("problem"),
        )
    )


def store_location_rollup(star: StarTables) -> DataFrame:
    per_store = _rev_rows(star.fact_sales, "store_key")
    s = star.dim_store.select("store_key", "country", "city")
    rows = per_store.join(s, "store_key", "left")
    rolled = rows.rollup("country", "city", "store_key").agg(
        F.sum("_rev").alias("_rev"), F.sum("_rows").alias("_rows"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "store")
        .when(F.col("_gid") == 1, "city")
        .when(F.col("_gid") == 3, "country")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "country",
        "city",
        "store_key",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
    )


def daily_running_revenue(star: StarTables) -> DataFrame:
    per_day = _rev_rows(star.fact_sales.where(F.col("sale_dt").isNotNull()), "sale_dt")
    # One row per calendar day with sales: a bounded input for a global running window.
    running = Window.orderBy("sale_dt").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "sale_dt",
        F.col("_rev").cast("double").alias("revenue"),
        F.sum("_rev").over(running).cast("double").alias("cumulative_revenue"),
        F.col("_rows").cast("bigint").alias("orders_count"),
    )


__all__ = [
    "mart_seller_sales",
    "category_month_revenue",
    "store_month_running_revenue",
    "cross_border_sales",
    "pet_type_category_affinity",
    "customer_rfm",
    "top3_products_per_category",
    "price_deviation",
    "sale_total_mismatch",
    "sales_outside_product_life",
    "store_location_rollup",
    "daily_running_revenue",
]
