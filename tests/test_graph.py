"""Graph analyses against brute force: union-find and dense power iteration."""

from types import SimpleNamespace

import numpy as np
import pandas as pd

from petstar import runs
from petstar.plans import graph


def test_components_match_union_find(spark, sf001):
    fact = pd.read_parquet(f"{sf001}/fact_sales.parquet", columns=["customer_key", "store_key"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, s in zip(fact["customer_key"], fact["store_key"]):
        a, b = find(("customer", c)), find(("store", s))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "store")
        for n in members:
            expected[n] = (label, len(members))
    got = {(r.node_type, r.node_id): (r.component_id, r.component_size)
           for r in runs.customer_store_components(spark, sf001).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, sf001):
    fact = pd.read_parquet(f"{sf001}/fact_sales.parquet", columns=["customer_key", "product_key"]).drop_duplicates()
    products = sorted(fact["product_key"].unique())
    idx = {p: i for i, p in enumerate(products)}
    n = len(products)
    w = np.zeros((n, n))
    for _, grp in fact.groupby("customer_key"):
        items = [idx[p] for p in grp["product_key"]]
        for a in items:
            for b in items:
                if a != b:
                    w[a, b] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        trans = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - 0.85) / n + 0.85 * (trans @ w) + 0.85 * dangling / n
        if np.max(np.abs(new - r) / new) < 1e-13:
            r = new
            break
        r = new
    got = {row.product_key: row for row in runs.product_pagerank(spark, sf001).collect()}
    assert set(got) == set(products)
    assert abs(sum(row.pagerank for row in got.values()) - 1.0) < 1e-9
    for p, i in idx.items():
        assert abs(got[p].pagerank - r[i]) <= 1e-6 * r[i]
    order = sorted(products, key=lambda p: (-got[p].pagerank, p))
    assert [got[p].rank_position for p in order] == list(range(1, n + 1))


def test_pagerank_of_a_chain_takes_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graph, "materialize", lambda df, keep=graph.materialize: stored.append(1) or keep(df))
    # Customer n buys products n and n + 1; one more customer buys a product nobody else does.
    sales = spark.createDataFrame([(f"c{n}", f"p{n + k}") for n in range(7) for k in (0, 1)] + [("d", "q")], "customer_key string, product_key string")
    got = {r.product_key: r.pagerank for r in graph.product_pagerank(SimpleNamespace(fact_sales=sales)).collect()}
    links = np.eye(9, k=1)
    links[7, 8] = 0
    links += links.T
    passed = links / np.maximum(links.sum(axis=0), 1)
    passed[:, 8] = 1 / 9
    want = np.linalg.solve(np.eye(9) - 0.85 * passed, np.full(9, 0.15 / 9))
    np.testing.assert_allclose([got[f"p{n}"] for n in range(8)] + [got["q"]], want, rtol=1e-7)
    assert len(stored) < 20
