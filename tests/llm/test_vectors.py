"""Vector search and near-duplicate vectors against comparing all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from petstar.llm.embedding_dedup import near_vectors
from petstar.llm.topk_search import best_in_tile, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, note string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with equal and near copies, and rows that cannot be compared."""
    rng = np.random.default_rng(5)
    base = rng.standard_normal((300, 16))
    near = base[:120] + 0.02 * rng.standard_normal((120, 16))
    crowd = base[7] + 0.01 * rng.standard_normal((60, 16))
    rows = [(i, [float(np.float32(x)) for x in v], i % 3 if i < 300 else (i - 300) % 3 if i < 420 else 1, "x") for i, v in enumerate([*base, *near, *crowd, base[7], base[7]])]
    odd = [None, [], [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [0.0] * 16, [0.5, 0.25]]
    rows += [(1000 + i, v, 1, None) for i, v in enumerate(odd)]
    rows += [(2000, rows[3][1], None, "no label"), rows[5], rows[5]]
    return rows


def _comparable(rows, width=16):
    found = {}
    for vec_id, v, label, _ in rows:
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            found[vec_id] = (np.array([*v, *[0.0] * (width - len(v))]), label)
    return found


@pytest.mark.parametrize("sizes", [{}, {"query_rows": 7, "tile_rows": 50, "merge_lists": 3}])
def test_top_k_equals_comparing_all(spark, vectors, sizes):
    got = top_k(spark.createDataFrame(vectors, SCHEMA), F.col("id") % 10 == 0, k=5, **sizes).collect()
    whole = {i: np.floor(v * 256).astype(int) for i, (v, _) in _comparable(vectors).items()}
    want = []
    for q in sorted(i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == want


def test_top_k_of_tiny_and_empty_tables(spark):
    two = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in top_k(two, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 65536), (1, 1, 0, 65536)]
    assert top_k(two.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_double_precision_stay_exact():
    big = np.array([[2.0**40, 1.0], [2.0**40, 2.0], [2.0**40, 3.0]])
    ids = np.arange(3)
    rows, columns, scores = best_in_tile(np.array([[2.0**20, 1.0]]), np.array([9]), big, ids, 2)
    assert sorted(zip(columns.tolist(), [int(s) for s in scores])) == [(1, 2**60 + 2), (2, 2**60 + 3)]


@pytest.mark.parametrize("sizes", [{}, {"tile_rows": 16, "pack_rows": 100}])
def test_near_vectors_against_all_pairs(spark, vectors, sizes):
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(vectors, SCHEMA), **sizes).collect()}
    assert set(got) == {r[0] for r in vectors}
    usable = {i: (v / np.linalg.norm(v), label) for i, (v, label) in _comparable(vectors).items() if label is not None and np.linalg.norm(v)}
    ids = sorted(usable)
    near = {i: {j for j in ids if j != i and usable[i][1] == usable[j][1] and usable[i][0] @ usable[j][0] >= 0.98} for i in ids}
    want, have = sum(map(len, near.values())), sum(r.n_links for r in got.values())
    assert 0.9 * want <= have <= want
    for i, r in got.items():
        assert r.n_links <= len(near.get(i, ()))
        assert r.kept == (r.component_id == i)
        assert (r.component_id != i) <= (r.n_links > 0)
    crowd = {r.component_id for i, r in got.items() if 420 <= i < 482}
    assert crowd == {got[7].component_id}


def test_near_vectors_without_usable_rows(spark):
    rows = [(1, None, 1, ""), (2, [0.0, 0.0], 1, ""), (3, [1.0], None, "")]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
