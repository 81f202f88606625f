"""Runnable jobs: each reads the tables of a data folder and runs one plan.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``raw_mock_data.parquet``, ``csv_lines.parquet``, the star tables),
and returns a DataFrame. Jobs that publish tables write them through
``output_target(spark)``: Parquet tables under the session's warehouse folder,
registered in the session catalog, each replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from functools import reduce

from pyspark.sql import functions as F

from petstar.plans import analyses as A
from petstar.plans import approx as AP
from petstar.plans import baskets as B
from petstar.plans import checks as C
from petstar.plans import graph as G
from petstar.plans import history as H
from petstar.plans import identity as P
from petstar.plans import marts as M
from petstar.plans import models as MO
from petstar.plans import reach as RE
from petstar.plans import reports as R
from petstar.plans import similar_names as N
from petstar.plans import star as S
from petstar.plans import versions as V
from petstar.plans.ingest import raw_from_csv_lines
from petstar.sinks import exports as X
from petstar.streaming import jobs as ST
from petstar.sinks.tables import CatalogTarget
from petstar.sources.tables import StarTables, read_table

WAREHOUSE_SUBDIR = "petstar"


def output_target(spark: SparkSession) -> CatalogTarget:
    """Tables under ``<spark.sql.warehouse.dir>/petstar``, published via the catalog."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return CatalogTarget(root=f"{root.rstrip('/')}/{WAREHOUSE_SUBDIR}")


def export_root(spark: SparkSession) -> str:
    """Folder for file exports: ``<spark.sql.warehouse.dir>/petstar/exports``."""
    return f"{output_target(spark).root}/exports"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_mock_data")


def _star(spark: SparkSession, data_dir: str) -> StarTables:
    return StarTables.read(spark, data_dir)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return output_target(spark).write(df, name)


# CSV exports -> raw rows ---------------------------------------------------------

def raw_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV export lines and publish them as the raw sale table.

    A malformed record fails the write, and the raw table published before stays.
    """
    raw = raw_from_csv_lines(read_table(spark, data_dir, "csv_lines"))
    return _publish(spark, raw, "raw_mock_data")


# Raw rows -> star -------------------------------------------------------------

def typed_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.typed_raw_sales(_raw(spark, data_dir))


def sale_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sale_surrogate_keys(_raw(spark, data_dir))


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, S.build_dim_customer(_raw(spark, data_dir)), "dim_customer")


def build_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, S.build_dim_seller(_raw(spark, data_dir)), "dim_seller")


def build_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, S.build_dim_supplier(_raw(spark, data_dir)), "dim_supplier")


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, S.build_dim_product(_raw(spark, data_dir)), "dim_product")


def build_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, S.build_dim_store(_raw(spark, data_dir)), "dim_store")


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, S.build_dim_date(_raw(spark, data_dir)), "dim_date")


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, S.build_fact_sales(_raw(spark, data_dir)), "fact_sales")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.run_star_job(_raw(spark, data_dir), output_target(spark))


def build_versioned_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of dated versions per dimension and the fact that refers to them."""
    return V.build_versioned_star(_raw(spark, data_dir), output_target(spark))


# Star -> marts ----------------------------------------------------------------

def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sales_wide(_star(spark, data_dir))


def mart_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, M.mart_product_sales(_star(spark, data_dir)), "mart_product_sales")


def mart_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, M.mart_customer_sales(_star(spark, data_dir)), "mart_customer_sales")


def mart_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, M.mart_time_sales(_star(spark, data_dir)), "mart_time_sales")


def mart_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, M.mart_store_sales(_star(spark, data_dir)), "mart_store_sales")


def mart_supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, M.mart_supplier_sales(_star(spark, data_dir)), "mart_supplier_sales")


def mart_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, M.mart_product_quality(_star(spark, data_dir)), "mart_product_quality")


def build_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.run_marts_job(_star(spark, data_dir), output_target(spark))


# Reports ------------------------------------------------------------------------

def top10_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top10_products(_star(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_category(_star(spark, data_dir))


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_ratings(_star(spark, data_dir))


def top10_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top10_customers(_star(spark, data_dir))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customers_by_country(_star(spark, data_dir))


def customer_avg_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_avg_order(_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_trend(_star(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_trend(_star(spark, data_dir))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.period_comparison(_star(spark, data_dir))


def avg_order_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_order_by_month(_star(spark, data_dir))


def top5_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top5_stores(_star(spark, data_dir))


def sales_by_store_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_store_city(_star(spark, data_dir))


def sales_by_store_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_store_country(_star(spark, data_dir))


def store_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.store_avg_check(_star(spark, data_dir))


def top5_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top5_suppliers(_star(spark, data_dir))


def supplier_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.supplier_avg_price(_star(spark, data_dir))


def sales_by_supplier_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_supplier_country(_star(spark, data_dir))


def best_and_worst_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.best_and_worst_rated(_star(spark, data_dir))


def rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_sales_correlation(_star(spark, data_dir))


def most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_reviewed_products(_star(spark, data_dir))


# Checks and whole runs ----------------------------------------------------------------

def _count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row (name, count); an empty input still gives its row with 0."""
    return df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count")
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw table, the star tables and the six marts built from the star."""
    star = _star(spark, data_dir)
    tables = {"raw_mock_data": _raw(spark, data_dir)}
    checked = ("fact_sales", "dim_customer", "dim_product", "dim_store", "dim_seller", "dim_supplier", "dim_date")
    tables.update({name: getattr(star, name) for name in checked})
    tables.update(M.all_marts(star))
    return reduce(DataFrame.unionByName, [_count_rows(df, name) for name, df in tables.items()])


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines -> raw table -> star -> marts, each stage reading the one before it
    as published; one row per written table with its stage and size.

    Every table is published only after it is written whole, so a stop part-way
    leaves the earlier versions in place and a rerun starts again from the lines.
    """
    target = output_target(spark)
    raw = target.write(raw_from_csv_lines(read_table(spark, data_dir, "csv_lines")), "raw_mock_data")
    star_counts = S.run_star_job(raw, target)
    star = StarTables.stored_in(spark, target)
    mart_counts = M.run_marts_job(star, target)
    return (
        _count_rows(raw, "raw_mock_data")
        .select(F.lit("raw").alias("stage"), "table_name", "row_count")
        .unionByName(star_counts.select(F.lit("star").alias("stage"), "table_name", "row_count"))
        .unionByName(mart_counts.select(F.lit("mart").alias("stage"), "table_name", "row_count"))
    )


# Further analyses -----------------------------------------------------------------

def mart_seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, A.mart_seller_sales(_star(spark, data_dir)), "mart_seller_sales")


def category_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_month_revenue(_star(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.customer_cohort_retention(_star(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the spans of days over which each product sold at one price."""
    return _publish(spark, H.product_price_history(_star(spark, data_dir)), "product_price_history")


def customer_reach_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return RE.customer_reach_by_place(_star(spark, data_dir))


def similar_partner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.similar_partner_names(_star(spark, data_dir))


def revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.revenue_seasonality(_star(spark, data_dir))


def store_month_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.store_month_running_revenue(_star(spark, data_dir))


def cross_border_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cross_border_sales(_star(spark, data_dir))


def pet_type_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pet_type_category_affinity(_star(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_rfm(_star(spark, data_dir))


def top3_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top3_products_per_category(_star(spark, data_dir))


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_deviation(_star(spark, data_dir))


def sale_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sale_total_mismatch(_star(spark, data_dir))


def sales_outside_product_life(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sales_outside_product_life(_star(spark, data_dir))


def store_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.store_location_rollup(_star(spark, data_dir))


def daily_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_running_revenue(_star(spark, data_dir))


# Data checks ------------------------------------------------------------------------

def raw_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.raw_value_quality(_raw(spark, data_dir))


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean raw rows (raw_clean) and the quarantined ones with their
    failing columns (raw_quarantine); return the quarantined rows."""
    clean, quarantined = C.raw_quarantine_split(_raw(spark, data_dir))
    _publish(spark, clean, "raw_clean")
    return _publish(spark, quarantined, "raw_quarantine")


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.raw_duplicate_rows(_raw(spark, data_dir))


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fact_orphan_keys(_star(spark, data_dir))


def conflicting_entity_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.conflicting_entity_versions(_raw(spark, data_dir))


# Exports --------------------------------------------------------------------------------

def export_mart_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each mart as a folder of JSON lines and return (mart_name, document) as read
    back from the folders. Each export has a folder of its own, ``run=<time and id>``, so one
    that stops part-way leaves earlier ones whole."""
    root = f"{export_root(spark)}/mart_documents/run={output_target(spark).run_id}"
    parts = []
    for name, mart in M.all_marts(_star(spark, data_dir)).items():
        path = f"{root}/{name}"
        X.mart_documents(mart).write.text(path)
        parts.append(spark.read.text(path).select(F.lit(name).alias("mart_name"), F.col("value").alias("document")))
    return reduce(DataFrame.unionByName, parts)


def export_mart_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    marts = M.all_marts(_star(spark, data_dir))
    records = reduce(DataFrame.unionByName, [X.mart_key_values(name, df) for name, df in marts.items()])
    return _publish(spark, records, "mart_key_value")


def export_sales_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, X.graph_nodes(_star(spark, data_dir)), "sales_graph_nodes")


def export_sales_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, X.graph_edges(_star(spark, data_dir).fact_sales), "sales_graph_edges")


def export_wide_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales_wide partitioned by sale month; rows per written partition."""
    wide = X.with_month_partition(M.sales_wide(_star(spark, data_dir)))
    written = output_target(spark).write(wide, "sales_wide_by_month", partition_by=("partition_key",))
    return written.groupBy("partition_key").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def export_wide_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales_wide clustered by day, store and product, in as many files as the session
    has shuffle partitions; return what each file holds."""
    star, files = _star(spark, data_dir), int(spark.conf.get("spark.sql.shuffle.partitions"))
    return X.file_ranges(_publish(spark, X.clustered(M.sales_wide(star), star.fact_sales, files), "sales_wide_clustered"))


# Approximate reports --------------------------------------------------------------------


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_customers_by_country(_star(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_monthly_active_customers(_star(spark, data_dir))


def approx_sale_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_sale_total_quantiles(_star(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_top_products(_star(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a summary of the customers of each sale day, and count periods from these."""
    daily = _publish(spark, RE.customer_day_sketches(_star(spark, data_dir).fact_sales), "customer_day_sketches")
    return RE.customers_in_last_days(daily)


# Streams ------------------------------------------------------------------------------------
# Each runs the stream over what the source holds (availableNow) from its checkpoint
# and returns the result table; a second call resumes and adds nothing twice.

def _table_stream(spark: SparkSession, data_dir: str, name: str) -> tuple[str, DataFrame]:
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return path, ST.read_table_stream(spark, path, spark.read.parquet(path).schema)


def streaming_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    source, raw = _table_stream(spark, data_dir, "raw_mock_data")
    return ST.run_to_files(spark, "fact_sales", source, ST.fact_rows(raw))


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sales = _table_stream(spark, data_dir, "fact_sales")
    return ST.run_to_keyed_log(spark, "monthly_revenue", source, ST.monthly_revenue(sales), ("year", "month"))


def streaming_store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sales = _table_stream(spark, data_dir, "fact_sales")
    return ST.run_to_keyed_log(spark, "store_daily_revenue", source, ST.store_daily_revenue(sales), ("store_key", "sale_dt"))


def streaming_sale_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sales = _table_stream(spark, data_dir, "fact_sales")
    return ST.run_to_files(spark, "unique_sales", source, ST.unique_sales(sales))


def streaming_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sales = _table_stream(spark, data_dir, "fact_sales")
    days = ST.run_to_keyed_log(spark, "customer_days", source, ST.customer_daily_revenue(sales), ("customer_key", "sale_dt"))
    return ST.first_purchases(days)


def streaming_buying_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sales = _table_stream(spark, data_dir, "fact_sales")
    days = ST.run_to_keyed_log(spark, "customer_sale_days", source, ST.customer_sale_days(sales), ("customer_key", "sale_dt"))
    return ST.buying_spells(days)


# Graph analyses ---------------------------------------------------------------------------

def customer_store_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.customer_store_components(_star(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.product_pagerank(_star(spark, data_dir))


def product_co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.product_co_purchase_pairs(_star(spark, data_dir))


def customer_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish which customer keys stand for the same person."""
    return _publish(spark, P.customer_identity_merge(_raw(spark, data_dir)), "customer_persons")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.product_recommendations(_star(spark, data_dir))


# Statistical analyses ----------------------------------------------------------------------


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.sale_anomaly_scores(_star(spark, data_dir))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.monthly_revenue_forecast(_star(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.customer_segments(_star(spark, data_dir))


def product_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.product_rating_prediction(_star(spark, data_dir))
