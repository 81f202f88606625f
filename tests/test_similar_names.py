"""Alike names: every pair above the threshold is found, whatever pieces the names share."""

import random

from pyspark.sql import functions as F

from petstar.plans.similar_names import compared_name, similar_names


def _pieces(name):
    return {name[i : i + 3] for i in range(max(1, len(name) - 2))}


def test_equals_comparing_all_pairs(spark):
    """Made-up names of few common words, with single characters changed."""
    draw = random.Random(5)
    names = {"a", "ab", "abc", "aaaa", "aaaaaaa", "é", "日本店", "日本店舗"}
    while len(names) < 250:
        name = list(" ".join(draw.choices(["pet", "shop", "paws", "city", "happy", "münchen"], k=draw.randint(1, 4))))
        if draw.random() < 0.6:
            name[draw.randrange(len(name))] = draw.choice("xyz")
        names.add("".join(name))
    expected = {}
    for a in names:
        for b in names:
            common, either = len(_pieces(a) & _pieces(b)), len(_pieces(a) | _pieces(b))
            if a < b and common * 10 >= either * 7:
                expected[a, b] = common / either
    got = similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert len(expected) > 50 and len(got) == len(expected)
    assert {(r.a, r.b): r.similarity for r in got} == expected


def test_names_are_compared_without_case_and_extra_spaces(spark):
    rows = spark.createDataFrame([("  Pet   SHOP ",), ("Café",), ("  ",), (None,)], "n string").coalesce(1)
    assert [r[0] for r in rows.select(compared_name(F.col("n"))).collect()] == ["pet shop", "café", "", None]


def test_compared_pairs_are_not_kept_until_they_are_alike(spark):
    """Pairs that share a rare piece are compared before repeats are dropped, not after."""
    names = spark.createDataFrame([("pet shop",), ("pet shops",)], "name string")
    plan = similar_names(names)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [a#" in plan and "Aggregate [a#" not in plan.rsplit("array_intersect", 1)[1]
    assert [tuple(r)[:2] for r in similar_names(names).collect()] == [("pet shop", "pet shops")]
