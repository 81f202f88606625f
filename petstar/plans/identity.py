"""Which customer keys stand for the same person.

A customer key covers six fields as they were typed, so one person gets a new key with every
other spelling, address or missing value. Keys are linked through what they share: the
e-mail address, or customer number and name together. A shared value is a node of its own
that its keys hang on, so an address that very many keys have is never spread out in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.keys import CUSTOMER_KEY_PARTS, hash_key
from petstar.operators.components import connected_components


def comparable(name: str) -> Column:
    """Text without spaces at the ends, in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def customer_identity_merge(raw: DataFrame) -> DataFrame:
    """``person_key`` (the smallest key of the person) and ``key_count`` per customer key."""
    number, first, last = (comparable(c) for c in ("sale_customer_id", "customer_first_name", "customer_last_name"))
    rows = raw.select(
        hash_key(CUSTOMER_KEY_PARTS).alias("customer_key"),
        F.to_json(F.struct(comparable("customer_email").alias("email"))).alias("_email"),
        F.when(number.isNotNull() & first.isNotNull() & last.isNotNull(), F.to_json(F.struct(number.alias("id"), first.alias("first"), last.alias("last")))).alias("_name"),
    ).distinct()
    # Shared values start with a brace, which sorts after every key.
    shared = F.explode(F.array(F.nullif("_email", F.lit("{}")), "_name")).alias("b")
    links = rows.select(F.col("customer_key").alias("a"), shared).where("b is not null")
    people = connected_components(links).where("id not like '{%'").withColumnRenamed("id", "customer_key")
    keys = rows.select("customer_key").distinct().join(people, "customer_key", "left")
    named = keys.select("customer_key", F.coalesce("component", "customer_key").alias("person_key"))
    return named.join(named.groupBy("person_key").agg(F.count(F.lit(1)).alias("key_count")), "person_key").select("customer_key", "person_key", "key_count")
