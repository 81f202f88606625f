"""Item co-occurrence counts and product pairs against brute-force pair counting."""

import itertools
import random
from collections import Counter

import pytest

from petstar import runs
from petstar.operators import cooccurrence
from petstar.operators.cooccurrence import co_occurrence_counts


def brute_pairs(links):
    baskets = {}
    for basket, item in links:
        if basket is not None and item is not None:
            baskets.setdefault(basket, set()).add(item)
    counts = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return counts


def made_up_links():
    rng = random.Random(7)
    items = [f"p{i:03d}" for i in range(40)]
    links = []
    for c in range(60):
        for item in rng.sample(items, rng.randint(0, 8)):
            links.append((f"c{c}", item))
    # One basket holding every item, repeated links, NULL keys on either side.
    links += [("everything", item) for item in items]
    links += [("c1", "p001"), ("c1", "p001"), (None, "p002"), ("c2", None), (None, None)]
    return links


@pytest.mark.parametrize(
    "item_block, per_group, dense_rows",
    [(1024, 250_000, 2048), (7, 15, 2048), (16, 40, 3), (5, 1, 1)],
)
def test_counts_match_brute_force(spark, monkeypatch, item_block, per_group, dense_rows):
    monkeypatch.setattr(cooccurrence, "DENSE_ROWS", dense_rows)
    monkeypatch.setattr(cooccurrence, "SPARSE_PAIRS", 50)
    links = made_up_links()
    df = spark.createDataFrame(links, "basket string, item string")
    got = {
        (r.item_a, r.item_b): r.n_common
        for r in co_occurrence_counts(df, "basket", "item", item_block, per_group).collect()
    }
    assert got == dict(brute_pairs(links))


def test_counts_of_too_few_items(spark):
    df = spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c3", None)], "basket string, item string")
    assert co_occurrence_counts(df, "basket", "item").count() == 0


def test_pairs_match_brute_force(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/fact_sales.parquet").select("customer_key", "product_key").collect()
    links = [(r.customer_key, r.product_key) for r in fact]
    counts = brute_pairs(links)
    per_product = Counter(item for _, item in {(b, i) for b, i in links if b is not None and i is not None})
    customers = len({b for b, _ in links if b is not None})
    want = {k: n for k, n in counts.items() if n >= 5}
    got = {(r.product_a, r.product_b): r for r in runs.product_co_purchase_pairs(spark, sf001).collect()}
    assert set(got) == set(want)
    for (a, b), n in want.items():
        row = got[(a, b)]
        assert row.customers_both == n
        assert row.support == pytest.approx(n / customers)
        assert row.lift == pytest.approx(n * customers / (per_product[a] * per_product[b]))


def test_ordinary_baskets_are_not_sent_to_every_block_of_items(spark):
    """Made-up baskets of two items each: work follows the pairs, not the number of items."""
    links = spark.range(2000).selectExpr("id div 2 as basket", "format_string('%06d', id) as item")
    counts = co_occurrence_counts(links, "basket", "item", item_block=64)
    assert "InPandas" not in counts._jdf.queryExecution().toString()
    assert counts.agg({"n_common": "sum"}).first()[0] == counts.count() == 1000
