"""How customers, prices and revenue develop over time.

Each report first sums the fact per key and day or month. The windows that follow see
one key's days or months, or the months of the whole shop, never single sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.money import exact_sum
from petstar.sources.tables import StarTables


def customer_cohort_retention(star: StarTables) -> DataFrame:
    """How many customers of each month of first purchase buy again in later months, and
    for how much. Undated sales do not count."""
    month = (F.year("sale_dt") * 12 + F.month("sale_dt") - 1).alias("_month")
    dated = star.fact_sales.where(F.col("sale_dt").isNotNull())
    per_customer = dated.groupBy("customer_key", month).agg(exact_sum("sale_total_price_num").alias("_rev"))
    first = F.min("_month").over(Window.partitionBy("customer_key")).alias("_first")
    cells = per_customer.select(first, "_month", "_rev").groupBy("_first", "_month").agg(F.count(F.lit(1)).alias("active"), F.sum("_rev").alias("_rev"))
    # Every customer is active in the first month, so that month's count is the size.
    size = F.max(F.when(F.col("_month") == F.col("_first"), F.col("active"))).over(Window.partitionBy("_first"))
    return cells.withColumn("cohort_size", size).select(
        F.date_format(F.make_date(F.floor(F.col("_first") / 12).cast("int"), F.col("_first") % 12 + 1, F.lit(1)), "yyyy-MM").alias("cohort_month"),
        (F.col("_month") - F.col("_first")).cast("int").alias("months_since"),
        "cohort_size",
        F.col("active").alias("active_customers"),
        (F.col("active") / F.col("cohort_size")).alias("retention"),
        F.col("_rev").cast("double").alias("revenue"),
    )


def product_price_history(star: StarTables) -> DataFrame:
    """From when to when each product sold at which price.

    A day's price is the one on most of its sale lines, the lower one in a tie; it holds
    until a day with another price. The last row of a product is open-ended."""
    price = F.col("product_price_num")
    priced = star.fact_sales.where(F.col("sale_dt").isNotNull() & price.isNotNull() & ~F.isnan(price))
    counted = priced.groupBy("product_key", "sale_dt", price.alias("price")).agg(F.count(F.lit(1)).alias("_n"))
    daily = counted.groupBy("product_key", "sale_dt").agg(F.min(F.struct(-F.col("_n"), "price")).getField("price").alias("price"))
    days = Window.partitionBy("product_key").orderBy("sale_dt")
    changes = daily.withColumn("_before", F.lag("price").over(days)).where("_before is null or _before <> price")
    following = F.lead("sale_dt").over(days)
    return changes.select(
        "product_key", "price", F.col("sale_dt").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current")
    )


def revenue_seasonality(star: StarTables) -> DataFrame:
    """How far each month of the year lies above (> 1) or below (< 1) the trend, which is
    the mean over the twelve months around it. Months without sales count as 0."""
    month = F.trunc("sale_dt", "month").alias("month")
    sold = star.fact_sales.where(F.col("sale_dt").isNotNull()).groupBy(month).agg(exact_sum("sale_total_price_num").cast("double").alias("_rev"))
    series = sold.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    series = series.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    revenue = series.join(sold, "month", "left").select("month", F.coalesce("_rev", F.lit(0.0)).alias("_rev"))
    months = Window.orderBy("month")  # one row per calendar month
    ends = F.lag("_rev", 6).over(months) + F.lead("_rev", 6).over(months)
    trend = (F.sum("_rev").over(months.rowsBetween(-5, 5)) + ends / 2) / 12
    ratios = revenue.withColumn("_trend", trend).select(F.month("month").alias("month"), F.expr("try_divide(_rev, nullif(_trend, 0))").alias("_ratio"))
    found = ratios.groupBy("month").agg(F.avg("_ratio").alias("seasonal_index"), F.count("_ratio").alias("years_used"))
    year = star.fact_sales.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return year.join(found, "month", "left").select("month", "seasonal_index", F.coalesce("years_used", F.lit(0).cast("long")).alias("years_used"))
