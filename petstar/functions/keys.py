"""Surrogate keys: SHA-256 over natural-key text, and the yyyyMMdd date key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Natural-key parts of each entity, as raw (untrimmed) sale-row columns.
CUSTOMER_KEY_PARTS = (
    "sale_customer_id",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_country",
    "customer_postal_code",
)
SELLER_KEY_PARTS = (
    "sale_seller_id",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
)
PRODUCT_KEY_PARTS = (
    "sale_product_id",
    "product_name",
    "product_category",
    "product_brand",
    "product_material",
    "product_size",
    "product_color",
    "supplier_name",
)
STORE_KEY_PARTS = ("store_name", "store_location", "store_city", "store_state", "store_country")
SUPPLIER_KEY_PARTS = ("supplier_name", "supplier_email", "supplier_phone", "supplier_city", "supplier_country")
SALE_KEY_PARTS = ("raw_file", "id", "sale_date", "sale_customer_id", "sale_product_id", "sale_total_price")

KEY_SEPARATOR = "||"


def hash_key(parts: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``'||'``, NULL taken as ``''``.

    Parts are used untrimmed and case-sensitive, so ``' a'`` and ``'a'`` differ while
    NULL and ``''`` give the same key. The separator is not escaped: parts that
    contain ``'||'`` can collide, which matches the keys already in the star.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("")) for p in parts]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *cols), 256)


def date_key(d: Column) -> Column:
    """yyyyMMdd integer of a date column; NULL stays NULL."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
