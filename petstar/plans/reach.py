"""How many different customers were reached: exactly per place and period, and
estimated for any span of days from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.sources.tables import StarTables

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB for a day.
SKETCH_BITS = 14
BLOCK_DAYS = 16
# A task holds up to twelve groups for each of so many sales.
SALES_PER_TASK = 100_000


def _group(**columns: Column | None) -> Column:
    types = {"year": "int", "month": "int"}
    return F.struct(*[(F.lit(None) if c is None else c).cast(types.get(n, "string")).alias(n) for n, c in columns.items()])


def customer_reach_by_place(star: StarTables) -> DataFrame:
    """Exact number of different customers per store, city, country and overall, each per
    month, year and for the whole time. Undated sales count for the whole time only.

    Distinct customers can't be added up, so each level needs its own. The sales are read
    once and reduced to one row per customer, store and month. These are sent to the
    customer's task, where all levels are formed and repeats dropped without another
    shuffle; what leaves it are counts. A customer has at most a row per store and month,
    and there are as many tasks as keep the groups of each few.
    """
    tasks = star.fact_sales.count() // SALES_PER_TASK + 1
    year, month = F.year("sale_dt").alias("year"), F.month("sale_dt").alias("month")
    met = star.fact_sales.select("customer_key", "store_key", year, month).distinct()
    met = met.join(star.dim_store.select("store_key", "country", "city"), "store_key", "left").repartition(tasks, "customer_key")
    country, city, store = F.col("country"), F.col("city"), F.col("store_key")
    places = F.array(
        _group(place_level=F.lit("store"), country=country, city=city, store_key=store),
        _group(place_level=F.lit("city"), country=country, city=city, store_key=None),
        _group(place_level=F.lit("country"), country=country, city=None, store_key=None),
        _group(place_level=F.lit("total"), country=None, city=None, store_key=None),
    )
    whole = _group(period_level=F.lit("all"), year=None, month=None)
    by_year = _group(period_level=F.lit("year"), year=F.col("year"), month=None)
    by_month = _group(period_level=F.lit("month"), year=F.col("year"), month=F.col("month"))
    periods = F.when(F.col("year").isNull(), F.array(whole)).otherwise(F.array(whole, by_year, by_month))
    groups = met.select("customer_key", F.explode(places).alias("place"), periods.alias("periods"))
    groups = groups.select("customer_key", "place", F.explode("periods").alias("period")).select("customer_key", "place.*", "period.*")
    columns = [c for c in groups.columns if c != "customer_key"]
    return groups.distinct().groupBy(*columns).agg(F.count(F.lit(1)).alias("customers"))


def customer_day_sketches(sales: DataFrame) -> DataFrame:
    """One mergeable summary (a HyperLogLog sketch) of the customers of each sale day."""
    dated = sales.where("sale_dt is not null")
    return dated.groupBy("sale_dt").agg(F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"))


def customers_in_last_days(sketches: DataFrame, spans: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Per day in ``sketches``, an estimate of the different customers in each span of days
    that ends with it, as ``customers_<n>d``.

    Days are first merged into blocks of sixteen. A span then takes the blocks that lie
    inside it and the single days at its ends: about 50 sketches for a year, not 365.
    """
    day = F.unix_date("sale_dt")
    block = F.floor(day / BLOCK_DAYS).cast("int")
    days = sketches.select(F.lit(1).alias("width"), day.alias("piece"), "customers")
    blocks = sketches.groupBy(block.alias("piece")).agg(F.hll_union_agg("customers").alias("customers"))
    pieces = days.unionByName(blocks.select(F.lit(BLOCK_DAYS).alias("width"), "piece", "customers"))

    ends = sketches.select("sale_dt", day.alias("last"), F.explode(F.array(*map(F.lit, spans))).alias("span"))
    ends = ends.select("sale_dt", "span", "last", (F.col("last") - F.col("span") + 1).alias("first"))
    wanted = ends.withColumn("day", F.explode(F.sequence("first", "last")))
    start = F.floor(F.col("day") / BLOCK_DAYS).cast("int") * BLOCK_DAYS
    inside = (start >= F.col("first")) & (start + BLOCK_DAYS - 1 <= F.col("last"))
    wanted = wanted.select(
        "sale_dt",
        "span",
        F.when(inside, BLOCK_DAYS).otherwise(1).alias("width"),
        F.when(inside, (start / BLOCK_DAYS).cast("int")).otherwise(F.col("day")).alias("piece"),
    ).distinct()
    merged = wanted.join(pieces, ["width", "piece"]).groupBy("sale_dt", "span").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("_n"))
    columns = [F.max(F.when(F.col("span") == n, F.col("_n"))).alias(f"customers_{n}d") for n in spans]
    return merged.groupBy("sale_dt").agg(*columns)
