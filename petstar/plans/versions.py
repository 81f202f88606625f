"""The star with dated versions of its dimensions.

A dimension keeps one row per key; when a customer moves or a product is renamed, every
sale then shows the same attributes. Here each key has a row for every span of days over
which its attributes stayed the same, and each sale names the version of its own day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.keys import CUSTOMER_KEY_PARTS, PRODUCT_KEY_PARTS, SELLER_KEY_PARTS, STORE_KEY_PARTS, SUPPLIER_KEY_PARTS, hash_key
from petstar.functions.parse import parse_date
from petstar.operators.lineage import materialize, shuffles_removed
from petstar.plans import star as S
from petstar.sinks.tables import TableTarget

ENTITIES = {
    "customer": (CUSTOMER_KEY_PARTS, S.customer_columns),
    "seller": (SELLER_KEY_PARTS, S.seller_columns),
    "product": (PRODUCT_KEY_PARTS, S.product_columns),
    "store": (STORE_KEY_PARTS, S.store_columns),
    "supplier": (SUPPLIER_KEY_PARTS, S.supplier_columns),
}


# Keys with this share of all sales, or more, are counted before their rows come together.
FREQUENT_SHARE = 0.01


def frequent_keys(raw: DataFrame) -> dict[str, list[str]]:
    """Per entity, the keys with at least ``FREQUENT_SHARE`` of all sales, and at most a few
    hundred others."""
    keys = raw.select(*[hash_key(parts).alias(entity) for entity, (parts, _) in ENTITIES.items()])
    found = keys.freqItems(keys.columns, FREQUENT_SHARE).first()
    return dict(zip(keys.columns, found))


def counted_versions(raw: DataFrame, entity: str, frequent: list[str]) -> DataFrame:
    """``key`` (as bytes), ``sale_dt``, the attributes, and ``sales``: the dated rows that have them.

    Attributes are most of what moves, so they move once: all rows of a key go to one
    partition, and whatever is grouped or ordered by key afterwards stays there. Rows of
    ``frequent`` keys are counted first and arrive as days and versions, not as sales.
    """
    parts, columns = ENTITIES[entity]
    group = ["key", "sale_dt", *columns()]
    rows = raw.select(hash_key(parts).alias("key"), parse_date("sale_date").alias("sale_dt"), *[c.alias(a) for a, c in columns().items()])
    rows, often = rows.where("sale_dt is not null"), F.col("key").isin(frequent)
    single = rows.where(~often).withColumn("sales", F.lit(1).cast("long"))
    counted = rows.where(often).groupBy(*group).agg(F.count(F.lit(1)).alias("sales"))
    together = single.unionByName(counted).withColumn("key", F.unhex("key")).repartition("key")
    return together.groupBy(*group).agg(F.sum("sales").alias("sales"))


def version_spans(raw: DataFrame, entity: str, frequent: list[str]) -> DataFrame:
    """One row per key and span of days with one version: ``key`` (as bytes), ``valid_from``,
    ``valid_to`` (NULL for the last one), the attributes, the columns that changed, its
    sales, and ``sale_days``, the days of those sales.

    The version of a day is the one on most of its rows; in a tie, the one that sorts first.
    """
    attributes = list(ENTITIES[entity][1]())
    best = F.min(F.struct(-F.col("sales"), F.struct(*attributes).alias("version"))).getField("version")
    daily = counted_versions(raw, entity, frequent).groupBy("key", "sale_dt").agg(best.alias("version"), F.sum("sales").alias("sales"))
    days = Window.partitionBy("key").orderBy("sale_dt")
    before = F.lag("version").over(days)
    started = F.when(before.isNull() | ~before.eqNullSafe(F.col("version")), F.col("sale_dt"))
    daily = daily.withColumn("_started", started).withColumn("valid_from", F.last("_started", ignorenulls=True).over(days))
    spans = daily.groupBy("key", "valid_from").agg(
        F.min("version").alias("version"), F.sum("sales").alias("sales_count"), F.collect_list("sale_dt").alias("sale_days")
    )
    order = Window.partitionBy("key").orderBy("valid_from")
    spans = spans.withColumns({"_before": F.lag("version").over(order), "valid_to": F.date_sub(F.lead("valid_from").over(order), 1)})
    differs = [F.when(~F.col("version")[a].eqNullSafe(F.col("_before")[a]), F.lit(a)) for a in attributes]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return spans.select("key", "valid_from", "valid_to", "version.*", changed.alias("changed_columns"), "sales_count", "sale_days")


def _text_key(key: str) -> Column:
    """The key as the star has it, from its bytes."""
    return F.lower(F.hex(key))


def version_table(spans: DataFrame, entity: str) -> DataFrame:
    """The spans as the table of an entity's versions."""
    return spans.select(_text_key("key").alias(f"{entity}_key"), *[c for c in spans.columns if c not in ("key", "sale_days")])


def _digest(*parts: Column) -> Column:
    """16 bytes that stand for the parts; NULL if one is NULL."""
    return F.substring(F.unhex(F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256)), 1, 16)


def versioned_fact(raw: DataFrame, spans: dict[str, DataFrame]) -> DataFrame:
    """The sales fact with, per entity, the first day of the version that held on the day of
    the sale (``customer_valid_from`` and so on). With the key it names one row of the
    version table. Undated sales stay, without versions.

    Every dated sale has its own key and day among the days of the spans, so the lookup is
    an equality join, also for keys with very many versions. Only digests go through it, of
    a sale's keys and day and of each key and day; the sale itself moves once, to meet what
    was found. Sales with equal keys and days have equal versions.
    """
    fact = S.build_fact_sales(raw)
    keys = [c for c in fact.columns if c.endswith("_key") and c != "date_key"]
    packed = fact.withColumns({k: F.unhex(k) for k in keys})
    day = F.col("sale_dt").cast("string")
    packed = packed.withColumn("_sale", _digest(*[F.col(f"{entity}_key") for entity in spans], F.coalesce(day, F.lit(""))))
    wanted = F.explode(F.array(*[F.struct(F.lit(entity).alias("entity"), F.col(f"{entity}_key").alias("key")) for entity in spans])).alias("_of")
    sales = packed.where("sale_dt is not null").select("_sale", "sale_dt", wanted)
    sales = sales.select("_sale", _digest(F.col("_of.entity"), F.col("_of.key"), day).alias("_day"))
    held = [
        versions.select("key", "valid_from", F.explode("sale_days").alias("sale_dt")).select(
            _digest(F.lit(entity), F.col("key"), day).alias("_day"), F.lit(entity).alias("entity"), "valid_from"
        )
        for entity, versions in spans.items()
    ]
    found = sales.join(reduce(DataFrame.unionByName, held), "_day").groupBy("_sale")
    dates = {entity: f"{entity}_valid_from" for entity in spans}
    found = found.agg(*[F.min(F.when(F.col("entity") == entity, F.col("valid_from"))).alias(d) for entity, d in dates.items()])
    return packed.join(found, "_sale", "left").withColumns({k: _text_key(k) for k in keys}).select(*fact.columns, *dates.values())


def build_versioned_star(raw: DataFrame, target: TableTarget) -> DataFrame:
    """Write ``dim_<entity>_versions`` for the five entities and ``fact_sales_versioned``;
    return every version's key, days, changed columns and number of sales."""
    frequent = frequent_keys(raw)
    spans = {entity: materialize(version_spans(raw, entity, frequent[entity])) for entity in ENTITIES}
    written = {entity: target.write(version_table(found, entity), f"dim_{entity}_versions") for entity, found in spans.items()}
    with shuffles_removed(raw.sparkSession):
        target.write(versioned_fact(raw, spans), "fact_sales_versioned")
    parts = [
        versions.select(F.lit(entity).alias("entity"), F.col(f"{entity}_key").alias("entity_key"), "valid_from", "valid_to", "changed_columns", "sales_count")
        for entity, versions in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)
