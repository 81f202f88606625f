"""Mixing, sharding and language ID: laws that must hold, and held-out accuracy."""

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from petstar.llm import language_id
from petstar.llm.mixing import _round_together, mix_sources
from petstar.llm.sharding import assign_shards, jump_hash
from tests.conftest import data_root


def _targets(sizes, weights=(3, 1, 2)):
    """Share 150% of the words by weight, again and again, until no source is above twice its own."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, rest, free = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while free and rest > 1e-9:
        unit = rest / sum(weight[s] for s in free)
        for s in free:
            target[s] += unit * weight[s]
        rest = sum(max(0.0, target[s] - 2 * sizes[s]) for s in order)
        target = {s: min(t, 2.0 * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < 2 * sizes[s]}
    return target


@pytest.mark.parametrize("block_rows", [20_000, 25])
def test_mix_meets_each_source_target(spark, block_rows):
    rng = np.random.default_rng(2)
    sources = ["a", "b", "é", "Z", None, "hot", "none"]
    rows = [(i, sources[k], int(rng.pareto(1.2) * 100) + 1, "x") for i, k in enumerate(rng.choice(6, 900, p=[0.1, 0.1, 0.05, 0.2, 0.05, 0.5]))]
    rows += [(900, "none", None, "x"), (901, "hot", 0, "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int, target string").repartition(4)
    mixed = mix_sources(docs, F.coalesce("n", F.lit(0)), block_rows=block_rows)
    got = mixed.collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(2), F.coalesce("n", F.lit(0)), block_rows=block_rows).collect())
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[1]] += r[2] or 0
        largest[r[1]] = max(largest[r[1]], r[2] or 0)
    want = _targets(sizes)
    for r in got:
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.copies * r.size
    for source in sizes:  # blocks of 25 rows cannot even out the largest document
        slack = max(0.01 * sizes[source], 30) if block_rows > len(rows) else largest[source]
        assert abs(taken[source] - want[source]) <= slack
    assert len(got) == len(rows)


def test_a_text_without_words_does_not_lose_what_a_block_owes():
    items = pd.DataFrame({"doc_id": [1, 2, 3], "size": [1000, 10, 0], "share": 0.5, "draw": [0.4, 0.3, 0.2]})
    done = _round_together(items, last_level=False)
    still_open = done[done["open"]]
    assert still_open["doc_id"].tolist() == [2]
    assert (done["extra"] * done["size"]).sum() + (still_open["share"] * still_open["size"]).sum() == pytest.approx(505)


def test_mix_of_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, n int")
    assert mix_sources(docs, F.col("n")).count() == 0


def test_an_added_shard_only_takes_rows():
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shards in (1, 2, 40):
        before, after = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        moved = before != after
        assert set(after[moved]) == {shards} and before.max() < shards
        assert moved.mean() == pytest.approx(1 / (shards + 1), rel=0.15)
    assert np.bincount(jump_hash(keys, 40)).min() > 350


@pytest.mark.parametrize("slot_rows", [100_000, 10])
def test_slots_have_no_gaps(spark, slot_rows):
    rows = [(i, "x") for i in range(3000)] + [(5, "x"), (5, "x"), (None, None)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, block string"), "doc_id", 7, slot_rows=slot_rows).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(got) == len(rows)
    assert assign_shards(spark.createDataFrame([], "doc_id long"), "doc_id", 7).count() == 0


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language_id.identify(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in found]) > 0.95
    assert all(0 <= r.p.score <= 1 for r in found)


def test_texts_without_letters(spark):
    texts = ["the cat sat on the mat and the dog", "le chat est sur la table et le chien"] * 5
    docs = spark.createDataFrame([(i, t, "en" if i % 2 == 0 else "fr", "x") for i, t in enumerate(texts)] + [(99, None, "en", "x"), (98, "12 %", "en", "x"), (97, "word", None, "x")], "doc_id long, text string, lang string, score string")
    model = language_id.train(docs)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 + 3 = ?"), (3, "the mat " * 50_000), (4, "é")], "doc_id long, text string")
    got = [r.p for r in odd.select("doc_id", language_id.identify(F.col("text"), model).alias("p")).orderBy("doc_id").collect()]
    assert [p.lang for p in got[:4]] == ["und", "und", "und", "en"] and got[4].lang in ("en", "fr") and got[0].score == 0
    assert language_id.train(docs.limit(0)) is None
    assert odd.select(language_id.identify(F.col("text"), None).alias("p")).where("p.lang = 'und'").count() == 5


def test_jump_hash_equals_the_published_loop():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 64, 500, dtype=np.uint64)
    for shards in (1, 2, 7, 41):
        want = []
        for key in keys.tolist():
            at, jump = -1, 0
            while jump < shards:
                at = jump
                key = (key * 2862933555777941757 + 1) % (1 << 64)
                jump = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
            want.append(at)
        assert jump_hash(keys, shards).tolist() == want


def test_shards_keep_other_columns(spark):
    rows = spark.createDataFrame([(i, i % 3, None) for i in range(50)], "id long, block long, start string")
    found = assign_shards(rows, "id", 4)
    assert found.columns == ["id", "block", "start", "shard", "slot", "grown_shard"]
    assert sorted((r.id, r.block) for r in found.collect()) == [(i, i % 3) for i in range(50)]
    with pytest.raises(ValueError, match="shard"):
        assign_shards(rows.withColumn("Shard", F.lit(1)), "id", 4)


def test_repeated_ids_are_learned_once(spark, monkeypatch):
    # Made-up sentences: 60 copies of one row must not outweigh the others.
    rows = [(1, "the cat sat on the mat", "en")] * 60 + [(2, "der Hund liegt im Garten", "de"), (2, "der Hund", "de")]
    seen = []
    monkeypatch.setattr(language_id, "fit", lambda flags, labels: seen.extend(labels))
    language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(seen) == ["de", "en"]
