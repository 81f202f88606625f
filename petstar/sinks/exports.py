"""Exports of the marts and the sales for other stores: JSON documents, key/value
records, a property graph of the star's entities, and wide rows, partitioned by month or
clustered by day, store and product.

Every export is built as a DataFrame here and written by the caller's target, so
the same plan serves a file folder, a table or a key/value loader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.money import exact_sum
from petstar.sources.tables import StarTables

# The column that keys each mart's rows in key/value exports.
MART_ROW_KEYS = {
    "mart_product_sales": "product_key",
    "mart_customer_sales": "customer_key",
    "mart_time_sales": "period",
    "mart_store_sales": "store_key",
    "mart_supplier_sales": "supplier_key",
    "mart_product_quality": "product_key",
}


def json_document(df: DataFrame) -> DataFrame:
    """One JSON object per row, keyed by the row's column names (dates as yyyy-MM-dd,
    NULL values left out)."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"dateFormat": "yyyy-MM-dd"})


def mart_documents(mart: DataFrame) -> DataFrame:
    """The documents of one mart: a single ``document`` column."""
    return mart.select(json_document(mart).alias("document"))


def mart_key_values(name: str, mart: DataFrame) -> DataFrame:
    key = F.concat(F.lit(f"{name}:"), F.coalesce(F.col(MART_ROW_KEYS[name]).cast("string"), F.lit("")))
    return mart.select(key.alias("key"), json_document(mart).alias("value"))


def _person_name(first: str, last: str):
    return F.when(F.col(first).isNotNull() | F.col(last).isNotNull(), F.concat_ws(" ", first, last))


def graph_nodes(star: StarTables) -> DataFrame:
    """Every entity of the five dimensions, plus keys the fact uses without a
    dimension row (in_dimension false, name NULL)."""
    kinds = [
        ("customer", "customer_key", star.dim_customer, _person_name("first_name", "last_name")),
        ("seller", "seller_key", star.dim_seller, _person_name("first_name", "last_name")),
        ("product", "product_key", star.dim_product, F.col("product_name")),
        ("store", "store_key", star.dim_store, F.col("store_name")),
        ("supplier", "supplier_key", star.dim_supplier, F.col("supplier_name")),
    ]
    parts = []
    for kind, key, dim, name in kinds:
        known = dim.select(F.col(key).alias("node_id"), name.alias("name"))
        used = star.fact_sales.select(F.col(key).alias("node_id")).where(F.col("node_id").isNotNull()).distinct()
        missing = used.join(known.select("node_id"), "node_id", "left_anti")
        parts.append(known.select(F.lit(kind).alias("node_type"), "node_id", F.lit(True).alias("in_dimension"), "name"))
        parts.append(
            missing.select(
                F.lit(kind).alias("node_type"), "node_id", F.lit(False).alias("in_dimension"), F.lit(None).cast("string").alias("name")
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Edge types of the sales graph: (type, source key, destination key).
EDGE_TYPES = (
    ("bought", "customer_key", "product_key"),
    ("sold", "seller_key", "customer_key"),
    ("sold_at", "product_key", "store_key"),
    ("supplied", "supplier_key", "product_key"),
)


def graph_edges(fact: DataFrame) -> DataFrame:
    """Distinct key pairs of the fact per edge type, with exact revenue and row count."""
    parts = [
        fact.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(exact_sum("sale_total_price_num").alias("_rev"), F.count(F.lit(1)).alias("sales_count"))
        .select(
            F.lit(kind).alias("edge_type"),
            "src",
            "dst",
            F.col("_rev").cast("double").alias("revenue"),
            F.col("sales_count").cast("bigint").alias("sales_count"),
        )
        for kind, src, dst in EDGE_TYPES
    ]
    return reduce(DataFrame.unionByName, parts)


def with_month_partition(wide: DataFrame) -> DataFrame:
    """Wide rows plus ``partition_key`` = 'yyyy-MM' of sale_dt (NULL for undated)."""
    return wide.withColumn("partition_key", F.date_format("sale_dt", "yyyy-MM"))


CLUSTERED_BY = ("sale_dt", "store_key", "product_key")
# Each of the three columns is cut into 2^5 ranges with about as many sales each.
RANGE_BITS = 5


def _place(column: str) -> Column:
    """A number in the order of the column: days as such, keys by their first hex digits."""
    return F.unix_date(column).cast("long") if column == "sale_dt" else F.conv(F.substring(column, 1, 8), 16, 10).cast("long")


def clustered(wide: DataFrame, sales: DataFrame, files: int) -> DataFrame:
    """``wide`` in ``files`` partitions, so that a filter on the day, the store or the product
    alone finds its rows in few of them.

    The bits of the three range numbers alternate in one number, read as a Gray code, by
    which rows are sorted: from one cell to the next, only one column changes its half, so
    a file between two cells stays narrow in the others. Ranges are quantiles of
    ``sales``, so a store with a third of all sales is spread over many files by its days
    and products. Undated sales count as the first day.
    """
    steps = [i / 2**RANGE_BITS for i in range(1, 2**RANGE_BITS)]
    edges = sales.agg(*[F.percentile_approx(_place(c), steps).alias(c) for c in CLUSTERED_BY]).first()
    curve = F.lit(0)
    for offset, column in enumerate(CLUSTERED_BY):
        bounds = F.array(*map(F.lit, edges[column] or []))
        place = _place(column)
        number = F.size(F.filter(bounds, lambda edge: edge < place))
        for bit in range(RANGE_BITS):
            curve = curve + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), 3 * bit + 2 - offset)
    placed = wide.withColumn("_curve", curve)
    for shift in (1, 2, 4, 8):
        placed = placed.withColumn("_curve", F.col("_curve").bitwiseXOR(F.shiftright("_curve", shift)))
    return placed.repartitionByRange(files, "_curve", *CLUSTERED_BY).sortWithinPartitions("_curve").drop("_curve")


def file_ranges(table: DataFrame) -> DataFrame:
    """Rows of each file of a stored table, and the range of each clustered column in it."""
    ranges = [f(c).alias(f"{n}_{c}") for c in CLUSTERED_BY for n, f in (("first", F.min), ("last", F.max))]
    return table.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"), *ranges)
