"""Best new items against a plain search, in one block and in many."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from petstar.operators import recommend


@pytest.mark.parametrize("links, similarities, cells", [(500_000, 1_000_000, 4_000_000), (60, 200, 50)])
def test_best_new_items_equal_a_plain_search(spark, monkeypatch, links, similarities, cells):
    monkeypatch.setattr(recommend, "LINKS_PER_TASK", links)
    monkeypatch.setattr(recommend, "SIMILARITIES_PER_TASK", similarities)
    rng = random.Random(7)
    held = {(b, i) for b in range(60) for i in [0, *rng.sample(range(1, 40), rng.randint(0, 6))]}  # nearly all have item 0
    held |= {(99, i) for i in range(40)}  # one basket has everything
    weights = {(i, j): rng.choice([0.25, 0.5, 0.125]) for i in range(40) for j in range(40) if i != j and rng.random() < 0.5}
    want = []
    for basket in {b for b, _ in held}:
        scores = defaultdict(float)
        for (i, j), w in weights.items():
            if (basket, i) in held and (basket, j) not in held:
                scores[j] += w
        best = sorted(scores, key=lambda j: (-scores[j], j))[:3]
        want += [(basket, k + 1, j, scores[j]) for k, j in enumerate(best)]
    pairs = spark.createDataFrame(sorted(held), "_basket long, _item long")
    similar = spark.createDataFrame([(i, j, w) for (i, j), w in weights.items()], "_from long, _item long, _similarity double")
    found = recommend.best_new_items(pairs, similar, 3).select("_basket", "rank_position", "_item", "_score").collect()
    assert sorted(map(tuple, found)) == sorted(want)


@pytest.mark.parametrize("wide", [0, 3, 10**6])
def test_widely_held_items_are_summed_once_for_all_their_baskets(monkeypatch, wide):
    """Made-up baskets, with all items, some and none of them counted as widely held."""
    rng = random.Random(wide)
    held = {b: {0, *rng.sample(range(1, 60), rng.randint(0, 5))} if b % 4 else {rng.randrange(60)} for b in range(80)}
    weights = {(i, j): rng.choice([0.25, 0.5, 0.125]) for i in range(60) for j in range(60) if i != j and (i == 0 or rng.random() < 0.2)}
    links = pa.table({
        "_basket": list(held), "_items": pa.array([list(i) for i in held.values()], pa.list_(pa.int64())),
        "_size": [len(i) for i in held.values()], "_least": [0.0] * len(held),
    })
    similar = pa.table({"_from": [i for i, _ in weights], "_item": [j for _, j in weights], "_similarity": list(weights.values())})
    monkeypatch.setattr(recommend, "WIDE_BASKETS", wide)
    monkeypatch.setattr(recommend, "CELLS", 300)
    want = []
    for basket, items in held.items():
        scores = {j: sum(weights.get((i, j), 0) for i in items) for j in set(range(60)) - items}
        want += [(basket, j, scores[j]) for j in sorted(scores, key=lambda j: (-scores[j], j))[:4] if scores[j]]
    got = recommend._best(links, similar, 4).to_pydict()
    assert sorted(zip(*got.values())) == sorted(want)
