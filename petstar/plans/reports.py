"""The assignment's analyses, each one small report built from the star.

Reports reuse the per-key aggregates of the marts (the fact grouped by one key,
then joined to one dimension). Top-N lists are per-partition top-n plus a merge,
with the full-population dense rank recovered from the n rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.money import exact_avg
from petstar.operators.ranking import desc, top_n_with_dense_rank
from petstar.plans import marts as M
from petstar.sources.tables import StarTables


def _product_values(star: StarTables) -> DataFrame:
    return M.product_sales(star).select(
        "product_key",
        "product_name",
        "product_category",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_qty").alias("total_quantity_sold"),
        F.col("_rows").alias("sales_count"),
        F.col("product_rating_num").alias("avg_rating"),
        F.col("product_reviews_int").alias("reviews_count"),
    )


def top10_products(star: StarTables, n: int = 10) -> DataFrame:
    ranked = top_n_with_dense_rank(
        _product_values(star), [desc("total_quantity_sold"), desc("total_revenue")], "product_key", n, "sales_rank"
    )
    return ranked.select(
        "sales_rank", "product_key", "product_name", "product_category", "total_quantity_sold", "total_revenue"
    )


def revenue_by_category(star: StarTables) -> DataFrame:
    return (
        M.product_sales(star)
        .groupBy("product_category")
        .agg(
            F.sum("_rev").cast("double").alias("total_revenue"),
            F.sum("_qty").alias("total_quantity_sold"),
            F.sum("_rows").alias("sales_count"),
        )
    )


def product_ratings(star: StarTables) -> DataFrame:
    return _product_values(star).select("product_key", "product_name", "product_category", "avg_rating", "reviews_count")


def most_reviewed_products(star: StarTables, n: int = 10) -> DataFrame:
    ranked = top_n_with_dense_rank(_product_values(star), [desc("reviews_count")], "product_key", n, "reviews_rank")
    return ranked.select("reviews_rank", "product_key", "product_name", "product_category", "reviews_count")


def best_and_worst_rated(star: StarTables) -> DataFrame:
    """Products whose rating equals the highest or the lowest of all rated products
    with sales; ties give several rows. The extremes are a one-row aggregate."""
    rated = _product_values(star).where(F.col("avg_rating").isNotNull() & ~F.isnan("avg_rating"))
    ends = rated.agg(F.max("avg_rating").alias("_hi"), F.min("avg_rating").alias("_lo"))
    hi = rated.join(F.broadcast(ends.select("_hi")), rated["avg_rating"] == F.col("_hi")).select(
        F.lit("highest").alias("end"), "product_key", "product_name", "avg_rating"
    )
    lo = rated.join(F.broadcast(ends.select("_lo")), rated["avg_rating"] == F.col("_lo")).select(
        F.lit("lowest").alias("end"), "product_key", "product_name", "avg_rating"
    )
    return hi.unionByName(lo)


def top10_customers(star: StarTables, n: int = 10) -> DataFrame:
    values = M.customer_sales(star).select(
        "customer_key",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_country",
        F.col("_rev").cast("double").alias("total_purchase_amount"),
        F.col("_rows").alias("orders_count"),
    )
    ranked = top_n_with_dense_rank(values, [desc("total_purchase_amount")], "customer_key", n, "purchase_rank")
    return ranked.select(
        "purchase_rank",
        "customer_key",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_country",
        "total_purchase_amount",
        "orders_count",
    )


def customers_by_country(star: StarTables) -> DataFrame:
    return star.dim_customer.groupBy("country").agg(F.count_distinct("customer_key").alias("customer_count"))


def customer_avg_order(star: StarTables) -> DataFrame:
    return M.customer_sales(star).select(
        "customer_key",
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("_rev").cast("double").alias("total_purchase_amount"),
        F.col("_rows").alias("orders_count"),
        exact_avg("_rev", "_rev_n").alias("avg_order_value"),
    )


def _dated_months(star: StarTables) -> DataFrame:
    return M.month_sales(star).where(F.col("year").isNotNull() & F.col("month").isNotNull())


def monthly_trend(star: StarTables) -> DataFrame:
    return _dated_months(star).select(
        M.period_label().alias("period"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("_rev").cast("double").alias("monthly_revenue"),
        F.col("_rows").alias("orders_count"),
        exact_avg("_qty", "_qty_n").alias("avg_order_size"),
    )


def yearly_trend(star: StarTables) -> DataFrame:
    return (
        _dated_months(star)
        .groupBy("year")
        .agg(
            F.sum("_rev").alias("_rev"),
            F.sum("_rows").alias("orders_count"),
            F.sum("_qty").alias("_qty"),
            F.sum("_qty_n").alias("_qty_n"),
        )
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("_rev").cast("double").alias("yearly_revenue"),
            "orders_count",
            exact_avg("_qty", "_qty_n").alias("avg_order_size"),
        )
    )


def avg_order_by_month(star: StarTables) -> DataFrame:
    return _dated_months(star).select(
        M.period_label().alias("period"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        exact_avg("_qty", "_qty_n").alias("avg_order_size"),
        F.col("_qty_n").alias("quantity_rows"),
    )


def period_comparison(star: StarTables) -> DataFrame:
    """Each month against the calendar month before and the same month a year before.

    Months are matched by equality on a month index (year * 12 + month - 1), so a
    month without sales gives NULL instead of silently bridging to an older month
    as a ``lag`` would. The input has one row per month.
    """
    months = _dated_months(star).select(
        "year",
        "month",
        (F.col("year") * 12 + F.col("month") - 1).alias("_idx"),
        F.col("_rev").alias("_rev"),
    )
    prev_m = months.select((F.col("_idx") + 1).alias("_idx"), F.col("_rev").alias("_prev_m"))
    prev_y = months.select((F.col("_idx") + 12).alias("_idx"), F.col("_rev").alias("_prev_y"))
    j = months.join(prev_m, "_idx", "left").join(prev_y, "_idx", "left")
    cur = F.col("_rev").cast("double")
    pm = F.col("_prev_m").cast("double")
    py = F.col("_prev_y").cast("double")
    ch_m = (F.col("_rev") - F.col("_prev_m")).cast("double")
    ch_y = (F.col("_rev") - F.col("_prev_y")).cast("double")
    return j.select(
        M.period_label().alias("period"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        cur.alias("monthly_revenue"),
        pm.alias("prev_month_revenue"),
        ch_m.alias("change_vs_prev_month"),
        F.try_divide(100.0 * ch_m, F.when(pm != 0, pm)).alias("pct_vs_prev_month"),
        py.alias("prev_year_revenue"),
        ch_y.alias("change_vs_prev_year"),
        F.try_divide(100.0 * ch_y, F.when(py != 0, py)).alias("pct_vs_prev_year"),
    )


def _store_values(star: StarTables) -> DataFrame:
    return M.store_sales(star)


def top5_stores(star: StarTables, n: int = 5) -> DataFrame:
    values = _store_values(star).select(
        "store_key",
        "store_name",
        "store_city",
        "store_country",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_rows").alias("orders_count"),
    )
    ranked = top_n_with_dense_rank(values, [desc("total_revenue")], "store_key", n, "store_rank")
    return ranked.select("store_rank", "store_key", "store_name", "store_city", "store_country", "total_revenue", "orders_count")


def sales_by_store_city(star: StarTables) -> DataFrame:
    """By city name alone: equal names in different countries are one row."""
    return (
        _store_values(star)
        .groupBy("store_city")
        .agg(
            F.sum("_rev").cast("double").alias("total_revenue"),
            F.sum("_rows").alias("orders_count"),
            F.count("store_key").alias("store_count"),
        )
    )


def sales_by_store_country(star: StarTables) -> DataFrame:
    return (
        _store_values(star)
        .groupBy("store_country")
        .agg(
            F.sum("_rev").cast("double").alias("total_revenue"),
            F.sum("_rows").alias("orders_count"),
            F.count("store_key").alias("store_count"),
            F.count_distinct("store_city").alias("city_count"),
        )
    )


def store_avg_check(star: StarTables) -> DataFrame:
    return _store_values(star).select(
        "store_key",
        "store_name",
        exact_avg("_rev", "_rev_n").alias("avg_check"),
        F.col("_rev_n").alias("priced_rows"),
        F.col("_rows").alias("orders_count"),
    )


def top5_suppliers(star: StarTables, n: int = 5) -> DataFrame:
    values = M.supplier_sales(star).select(
        "supplier_key",
        "supplier_name",
        "supplier_country",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_qty").alias("total_quantity_sold"),
    )
    ranked = top_n_with_dense_rank(values, [desc("total_revenue")], "supplier_key", n, "supplier_rank")
    return ranked.select(
        "supplier_rank", "supplier_key", "supplier_name", "supplier_country", "total_revenue", "total_quantity_sold"
    )


def supplier_avg_price(star: StarTables) -> DataFrame:
    """Mean of the fact's product price over the supplier's sale rows (a product sold
    often weighs more), with the number of distinct products sold."""
    products = (
        star.fact_sales.select("supplier_key", "product_key")
        .where(F.col("product_key").isNotNull())
        .distinct()
        .groupBy("supplier_key")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    base = M.supplier_sales(star).join(products, "supplier_key", "left")
    return base.select(
        "supplier_key",
        "supplier_name",
        exact_avg("_price", "_price_n").alias("avg_product_price"),
        F.col("_price_n").alias("priced_rows"),
        F.coalesce(F.col("product_count"), F.lit(0)).cast("bigint").alias("product_count"),
    )


def sales_by_supplier_country(star: StarTables) -> DataFrame:
    return (
        M.supplier_sales(star)
        .groupBy("supplier_country")
        .agg(
            F.sum("_rev").cast("double").alias("total_revenue"),
            F.sum("_qty").alias("total_quantity_sold"),
            F.sum("_rows").alias("orders_count"),
            F.count("supplier_key").alias("supplier_count"),
        )
    )


def rating_sales_correlation(star: StarTables) -> DataFrame:
    return M.rating_sales_correlation(star)
