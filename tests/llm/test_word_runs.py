"""Runs and Lyndon words against their definitions."""

import random

import numpy as np
from pyspark.sql import functions as F

from petstar.llm.word_runs import find_runs, lyndon_lengths, word_runs


def _longest_lyndon(word):
    out = []
    for i in range(len(word)):
        ends = [j for j in range(i + 1, len(word) + 1) if all(word[i:j] < word[k:j] for k in range(i + 1, j))]
        out.append(max(ends) - i)
    return out


def _runs(word, least, repeats):
    found = {}
    for p in range(1, len(word) // repeats + 1):
        i = 0
        while i + p < len(word):
            j = i
            while j + p < len(word) and word[j] == word[j + p]:
                j += 1
            if j + p - i >= max(least, repeats * p):
                found.setdefault((i, j + p - i), p)  # the smallest period comes first
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _words(rng):
    word = []
    while len(word) < rng.randint(1, 60):
        part = [rng.randrange(rng.choice([2, 3, 9])) for _ in range(rng.randint(1, 6))]
        word += part * rng.choice([1, 1, 2, 5])
    return word


def test_lyndon_lengths():
    rng = random.Random(2)
    for _ in range(400):
        word = _words(rng)
        assert lyndon_lengths(np.array(word)).tolist() == _longest_lyndon(word)
    assert lyndon_lengths(np.zeros(0, np.int64)).tolist() == []


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(3)
    hits = 0
    for _ in range(3000):
        word = _words(rng)
        for least, repeats in ((6, 4), (4, 3)):
            want = _runs(word, least, repeats)
            assert find_runs(np.array(word), least, repeats) == want
            hits += len(want)
    assert hits > 1000


def test_texts(spark):
    rows = [
        (1, "a b  a b\ta b a b c", [(0, 8, 2)], "a b c"),
        (2, None, [], ""),
        (3, "", [], ""),
        (4, " \n ", [], ""),
        (5, "no no no no no no\x0bwell well", [(0, 6, 1)], "no well well"),
        (6, "x " * 50_000 + "y " + "p q r " * 50_000, [(0, 50_000, 1), (50_001, 150_000, 3)], "x y p q r"),
        (7, "five five five five five", [], "five five five five five"),
    ]
    docs = spark.createDataFrame([(i, t) for i, t, _, _ in rows], "doc_id long, text string")
    got = docs.select("doc_id", word_runs(F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [(r.doc_id, [tuple(x) for x in r.f.runs], r.f.collapsed) for r in got] == [(i, runs, kept) for i, _, runs, kept in rows]
    assert docs.limit(0).select(word_runs(F.col("text"))).count() == 0
