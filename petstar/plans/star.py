"""The star job: raw sale rows -> six dimensions and the sales fact.

Each output reads only the raw columns it needs, so at scale every table is a
column-pruned scan of the raw Parquet plus, for dimensions, one aggregation on the
key. Nothing is cached between outputs: re-reading a few pruned columns is cheaper
than holding the whole raw table in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.keys import (
    CUSTOMER_KEY_PARTS,
    PRODUCT_KEY_PARTS,
    SALE_KEY_PARTS,
    SELLER_KEY_PARTS,
    STORE_KEY_PARTS,
    SUPPLIER_KEY_PARTS,
    date_key,
    hash_key,
)
from petstar.functions.parse import clean_text, parse_date, parse_double, parse_int
from petstar.operators.dedup import one_row_per_key
from petstar.sinks.tables import TableTarget, write_counted
from petstar.sources.schema import DATE_COLUMNS, DOUBLE_COLUMNS, INT_COLUMNS

STAR_ORDER = (
    "dim_customer",
    "dim_seller",
    "dim_supplier",
    "dim_product",
    "dim_store",
    "dim_date",
    "fact_sales",
)


def typed_raw_sales(raw: DataFrame) -> DataFrame:
    """raw_file, id and the eleven typed columns, one row per raw row."""
    return raw.select(
        "raw_file",
        "id",
        *[parse_int(src).alias(dst) for src, dst in INT_COLUMNS.items()],
        *[parse_double(src).alias(dst) for src, dst in DOUBLE_COLUMNS.items()],
        *[parse_date(src).alias(dst) for src, dst in DATE_COLUMNS.items()],
    )


def sale_surrogate_keys(raw: DataFrame) -> DataFrame:
    """The five dimension keys, the sale key and the date key of every raw row."""
    return raw.select(
        "raw_file",
        "id",
        hash_key(CUSTOMER_KEY_PARTS).alias("customer_key"),
        hash_key(SELLER_KEY_PARTS).alias("seller_key"),
        hash_key(PRODUCT_KEY_PARTS).alias("product_key"),
        hash_key(STORE_KEY_PARTS).alias("store_key"),
        hash_key(SUPPLIER_KEY_PARTS).alias("supplier_key"),
        hash_key(SALE_KEY_PARTS).alias("sale_key"),
        date_key(parse_date("sale_date")).alias("date_key"),
    )


def _dimension(raw: DataFrame, key_name: str, key: Column, attrs: dict[str, Column]) -> DataFrame:
    rows = raw.select(key.alias(key_name), *[c.alias(a) for a, c in attrs.items()])
    return one_row_per_key(rows, key_name, list(attrs))


def customer_columns() -> dict[str, Column]:
    """Cleaned attributes of dim_customer, by output name, from one raw row."""
    return {
        "source_customer_id": clean_text("sale_customer_id"),
        "first_name": clean_text("customer_first_name"),
        "last_name": clean_text("customer_last_name"),
        "customer_age_int": parse_int("customer_age"),
        "email": clean_text("customer_email"),
        "country": clean_text("customer_country"),
        "postal_code": clean_text("customer_postal_code"),
        "pet_type": clean_text("customer_pet_type"),
        "pet_name": clean_text("customer_pet_name"),
        "pet_breed": clean_text("customer_pet_breed"),
    }


def build_dim_customer(raw: DataFrame) -> DataFrame:
    return _dimension(raw, "customer_key", hash_key(CUSTOMER_KEY_PARTS), customer_columns())


def seller_columns() -> dict[str, Column]:
    """Cleaned attributes of dim_seller, by output name, from one raw row."""
    return {
        "source_seller_id": clean_text("sale_seller_id"),
        "first_name": clean_text("seller_first_name"),
        "last_name": clean_text("seller_last_name"),
        "email": clean_text("seller_email"),
        "country": clean_text("seller_country"),
        "postal_code": clean_text("seller_postal_code"),
    }


def build_dim_seller(raw: DataFrame) -> DataFrame:
    return _dimension(raw, "seller_key", hash_key(SELLER_KEY_PARTS), seller_columns())


def supplier_columns() -> dict[str, Column]:
    """Cleaned attributes of dim_supplier, by output name, from one raw row."""
    return {
        "supplier_name": clean_text("supplier_name"),
        "contact": clean_text("supplier_contact"),
        "email": clean_text("supplier_email"),
        "phone": clean_text("supplier_phone"),
        "address": clean_text("supplier_address"),
        "city": clean_text("supplier_city"),
        "country": clean_text("supplier_country"),
    }


def build_dim_supplier(raw: DataFrame) -> DataFrame:
    return _dimension(raw, "supplier_key", hash_key(SUPPLIER_KEY_PARTS), supplier_columns())


def product_columns() -> dict[str, Column]:
    """Cleaned attributes of dim_product, by output name, from one raw row."""
    return {
        "supplier_key": hash_key(SUPPLIER_KEY_PARTS),
        "source_product_id": clean_text("sale_product_id"),
        "product_name": clean_text("product_name"),
        "category": clean_text("product_category"),
        "product_price_num": parse_double("product_price"),
        "product_quantity_int": parse_int("product_quantity"),
        "pet_category": clean_text("pet_category"),
        "product_weight_num": parse_double("product_weight"),
        "color": clean_text("product_color"),
        "size": clean_text("product_size"),
        "brand": clean_text("product_brand"),
        "material": clean_text("product_material"),
        "description": clean_text("product_description"),
        "product_rating_num": parse_double("product_rating"),
        "product_reviews_int": parse_int("product_reviews"),
        "product_release_dt": parse_date("product_release_date"),
        "product_expiry_dt": parse_date("product_expiry_date"),
    }


def build_dim_product(raw: DataFrame) -> DataFrame:
    """Product dimension; ``supplier_key`` is the surviving row's own supplier key."""
    return _dimension(raw, "product_key", hash_key(PRODUCT_KEY_PARTS), product_columns())


def store_columns() -> dict[str, Column]:
    """Cleaned attributes of dim_store, by output name, from one raw row."""
    return {
        "store_name": clean_text("store_name"),
        "location": clean_text("store_location"),
        "city": clean_text("store_city"),
        "state": clean_text("store_state"),
        "country": clean_text("store_country"),
        "phone": clean_text("store_phone"),
        "email": clean_text("store_email"),
    }


def build_dim_store(raw: DataFrame) -> DataFrame:
    return _dimension(raw, "store_key", hash_key(STORE_KEY_PARTS), store_columns())


def build_dim_date(raw: DataFrame) -> DataFrame:
    """One row per distinct sale date that parses; only dates with sales appear.

    Distinct raw date texts are taken first (a partial aggregation on a short
    string), so the parsing runs once per distinct text, not once per sale.
    """
    texts = raw.select("sale_date").where(F.col("sale_date").isNotNull()).distinct()
    d = parse_date("sale_date")
    return (
        texts.select(d.alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
        .select(
            date_key(F.col("date")).alias("date_key"),
            "date",
            F.year("date").alias("year"),
            F.quarter("date").alias("quarter"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            F.date_format("date", "MMMM").alias("month_name"),
        )
    )


def build_fact_sales(raw: DataFrame) -> DataFrame:
    """One fact row per raw row: keys, lineage, date and amounts; nothing filtered."""
    sale_dt = parse_date("sale_date")
    return raw.select(
        hash_key(SALE_KEY_PARTS).alias("sale_key"),
        hash_key(CUSTOMER_KEY_PARTS).alias("customer_key"),
        hash_key(SELLER_KEY_PARTS).alias("seller_key"),
        hash_key(PRODUCT_KEY_PARTS).alias("product_key"),
        hash_key(STORE_KEY_PARTS).alias("store_key"),
        hash_key(SUPPLIER_KEY_PARTS).alias("supplier_key"),
        date_key(sale_dt).alias("date_key"),
        F.col("raw_file").alias("source_file"),
        F.col("id").alias("source_row_id"),
        sale_dt.alias("sale_dt"),
        parse_int("sale_quantity").alias("sale_quantity_int"),
        parse_double("sale_total_price").alias("sale_total_price_num"),
        parse_double("product_price").alias("product_price_num"),
    )


BUILDERS = {
    "dim_customer": build_dim_customer,
    "dim_seller": build_dim_seller,
    "dim_supplier": build_dim_supplier,
    "dim_product": build_dim_product,
    "dim_store": build_dim_store,
    "dim_date": build_dim_date,
    "fact_sales": build_fact_sales,
}


def star_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """The seven star tables as lazy plans over ``raw``."""
    return {name: BUILDERS[name](raw) for name in STAR_ORDER}


def run_star_job(raw: DataFrame, target: TableTarget) -> DataFrame:
    """Write the seven star tables (each replaced whole) and return their row counts.

    The session time zone is pinned to UTC for the run. Rows are counted as they
    are written.
    """
    spark = raw.sparkSession
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return write_counted(spark, star_tables(raw), target)
