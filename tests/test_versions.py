"""Dated dimension versions: equal to a plain search over the rows, and right for each sale."""

import datetime
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from petstar import runs
from petstar.functions.keys import hash_key
from petstar.functions.parse import parse_date
from petstar.plans.versions import ENTITIES, frequent_keys, version_spans
from petstar.sources.tables import read_table


def _order(value):
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, value)


def _expected(raw, entity):
    parts, columns = ENTITIES[entity]
    attributes = columns()
    rows = raw.select(hash_key(parts), parse_date("sale_date"), *[c.alias(a) for a, c in attributes.items()]).collect()
    days = defaultdict(Counter)
    for key, day, *version in rows:
        if day:
            days[key, day][tuple(map(_order, version))] += 1
    found, last = [], {}
    for (key, day), versions in sorted(days.items()):
        best = min(versions, key=lambda v: (-versions[v], v))
        before = last.get(key)
        if before is None or before["version"] != best:
            changed = [a for a, x, y in zip(attributes, before["version"], best) if x != y] if before else []
            if before:
                before["to"] = day - datetime.timedelta(days=1)
            last[key] = {"key": key, "from": day, "to": None, "changed": changed, "n": 0, "version": best}
            found.append(last[key])
        last[key]["n"] += sum(versions.values())
    return sorted((entity, r["key"], r["from"], r["to"], r["changed"], r["n"]) for r in found)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_equal_a_plain_search(spark, request, folder):
    data = request.getfixturevalue(folder)
    raw = read_table(spark, data, "raw_mock_data")
    got = sorted(map(tuple, runs.build_versioned_star(spark, data).collect()), key=lambda r: r[:3])
    assert got == [row for entity in sorted(ENTITIES) for row in _expected(raw, entity)]

    fact = spark.table("fact_sales_versioned")
    assert fact.count() == raw.count()
    for entity in ENTITIES:
        assert fact.where(F.col("sale_dt").isNull() != F.col(f"{entity}_valid_from").isNull()).count() == 0
        versions = spark.table(f"dim_{entity}_versions").withColumnRenamed("valid_from", f"{entity}_valid_from")
        held = fact.join(versions, [f"{entity}_key", f"{entity}_valid_from"])
        held = held.where(f"sale_dt >= {entity}_valid_from and (valid_to is null or sale_dt <= valid_to)")
        assert held.count() == fact.where("sale_dt is not null").count()


def test_attributes_are_shuffled_once_and_frequent_keys_after_counting(spark, sf001):
    raw = read_table(spark, sf001, "raw_mock_data")
    plan = version_spans(raw, "customer", [])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1

    store = raw.select(hash_key(ENTITIES["store"][0])).first()[0]
    plain, counted = (version_spans(raw, "store", frequent).withColumn("sale_days", F.sort_array("sale_days")) for frequent in ([], [store]))
    assert plain.exceptAll(counted).count() == 0 == counted.exceptAll(plain).count()

    one_store = raw.withColumns({part: F.lit("same") for part in ENTITIES["store"][0]})
    assert one_store.select(hash_key(ENTITIES["store"][0])).first()[0] in frequent_keys(one_store)["store"]
