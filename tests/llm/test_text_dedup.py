"""Near-duplicate texts and repeated passages against plain comparisons."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from petstar.llm.minhash_dedup import CHARACTERS, FIRST_CHARACTER, ODD_LONGS, _links_in_cell, near_duplicate_groups, word_hashes
from petstar.llm.suffix_dedup import COVER, PERIOD, equal_strings, remove_repeats

SCHEMA = "doc_id long, text string, id int, words string"


def _words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 8))) for _ in range(n)]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def _groups(links, ids):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_fall_into_one_group(spark):
    rng = random.Random(3)
    shared = _words(rng, 60)  # a passage that many texts have in common
    texts = []
    for _ in range(12):
        base = _words(rng, rng.randint(40, 200))
        texts.append(base)
        for _ in range(rng.randint(0, 5)):
            texts.append([rng.choice(base) if rng.random() < 0.05 else w for w in base if rng.random() > 0.02])
    texts += [_words(rng, 80) + shared + _words(rng, 80) for _ in range(20)]
    rng.shuffle(texts)
    rows = [(i, " ".join(t), 1, "") for i, t in enumerate(texts)]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if _distance(texts[i], texts[j]) <= 0.2 * max(len(texts[i]), len(texts[j]))]
    want = _groups(near, range(len(texts)))
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want


def test_copies_among_texts_of_the_same_paragraphs(spark):
    rng = random.Random(4)
    paragraphs = [_words(rng, 10) for _ in range(12)]
    rows = []
    for i in range(500):
        text = sum(rng.sample(paragraphs, 12), [])
        copy = list(text)
        for place in rng.sample(range(len(copy)), 3):
            copy[place] = "changed"
        rows += [(i, " ".join(text), 1, ""), (i + 500, " ".join(copy), 1, "")]
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), cell_rows=100).collect()}
    assert [i for i in range(500) if got[i] != got[i + 500]] == []


def test_an_original_links_variants_that_differ_from_each_other(spark):
    rng = random.Random(6)
    sections = [_words(rng, 40) for _ in range(9)]
    rows = [(i, " ".join(sum(sections[: i % 9] + [_words(rng, 40)] + sections[i % 9 + 1 :], [])), 1, "") for i in range(90)]
    rows.append((90, " ".join(sum(sections, [])), 1, ""))
    assert {r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}


def test_links_of_a_cell_connect_its_near_copies_without_listing_all_pairs():
    rng = random.Random(8)
    shared = _words(rng, 60)
    originals = [shared + _words(rng, 40) for _ in range(4)]  # made-up texts with one passage in common
    texts = []
    for n in range(80):
        words = list(originals[n % 4])
        words[rng.randrange(100)] = f"changed{n}"
        texts.append(word_hashes(" ".join(words)) % np.uint64(CHARACTERS) + np.uint64(FIRST_CHARACTER))
    odd = [np.packbits((np.bincount(t.astype(np.int64) % (64 * ODD_LONGS), minlength=64 * ODD_LONGS) & 1).astype(bool)).view(np.int64) for t in texts]
    ids, zeros = np.arange(80), np.zeros(80, np.int64)
    cell = {"id": ids, "component": ids, "block": zeros, "i": zeros, "j": zeros, "entry": zeros + 7}
    cell |= {"words": [t.astype("<u4").tobytes().decode("utf-32-le") for t in texts], "odd": [o.tolist() for o in odd], "sketch": [[7]] * 80}
    found = pa.Table.from_batches(_links_in_cell(0.8)(iter([pa.RecordBatch.from_pydict(cell)])))
    links = list(zip(found["a"].to_pylist(), found["b"].to_pylist()))
    assert len(links) == 80 - 4
    assert _groups(links, range(80)) == {n: n % 4 for n in range(80)}


def test_very_long_near_copies_are_compared_in_seconds(spark):
    rng = random.Random(9)
    text = _words(rng, 200_000)
    copy = [w for w in text if rng.random() > 0.001]
    other = _words(rng, 200_000)
    docs = spark.createDataFrame([(i, " ".join(t), 1, "") for i, t in enumerate((text, copy, other))], SCHEMA)
    begun = time.monotonic()
    assert [r.group_id for r in near_duplicate_groups(docs).orderBy("doc_id").collect()] == [0, 0, 2]
    assert time.monotonic() - begun < 120


def test_texts_without_words_and_repeated_rows(spark):
    rows = [(1, None, 0, ""), (2, None, 0, ""), (3, "", 0, ""), (4, "", 0, ""), (5, "one", 0, ""), (6, "one", 0, ""), (6, "one", 0, ""), (7, "one  two", 0, ""), (8, "one two", 0, ""), (9, "x" * 100_000, 0, "")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, True), (2, 2, True), (3, 3, True), (4, 3, False), (5, 5, True), (6, 5, False), (7, 7, True), (8, 7, False), (9, 9, True)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_difference_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equal_strings_names_equal_suffixes_alike():
    rng = np.random.default_rng(1)
    text = np.frombuffer(b"".join(rng.choice([b"ab", b"abc", b"x" * 40, b"a" * 130]) for _ in range(400)), np.uint8)
    suffixes = rng.permutation(len(text) - 100)
    names = equal_strings(text, suffixes, 100)
    raw = text.tobytes()
    by_text = {}
    for s, n in zip(suffixes.tolist(), names.tolist()):
        assert by_text.setdefault(raw[s : s + 100], n) == n
    assert len(by_text) == len(set(names.tolist()))


def _without_repeats(docs, length=100):
    seen, out = set(), {}
    for key, text in sorted(docs.items()):
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - length + 1):
            part = text[s : s + length]
            if part in seen:
                gone[s : s + length] = True
            seen.add(part)
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        out[key] = (bytes(np.frombuffer(text, np.uint8)[~gone]), edges[::2].tolist(), edges[1::2].tolist())
    return out


@pytest.mark.parametrize("task_bytes", [4 << 20, 2000])
def test_repeats_equal_a_plain_search(spark, task_bytes):
    rng = random.Random(8)
    texts = [" ".join(_words(rng, rng.randint(5, 120))) for _ in range(30)]
    passage, other = " ".join(_words(rng, 40)), "é" * 60
    for _ in range(40):
        host = rng.choice(texts)
        cut = rng.randint(0, len(host))
        part = rng.choice([passage, passage[13:], other, "ab" * 90, "=" * 150, host])
        texts.append(host[:cut] + part + host[cut:])
    texts += [texts[0], texts[0], "", "short", "a" * 100, "a" * 101, "-" * 5000]
    rows = [(3 * i, t, 1, "") for i, t in enumerate(texts)] + [(1, None, 1, "")]
    got = {r.id: (bytes(r.kept), r.starts, r.ends) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), task_bytes=task_bytes).collect()}
    want = {k: v for k, v in _without_repeats({i: t.encode() for i, t, _, _ in rows if t is not None}).items() if v[1]}
    assert got == want


def test_phrases_said_over_and_over_in_one_text(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        phrase = "".join(_words(rng, 2)) + " "
        rows.append((i, " ".join(_words(rng, rng.randint(5, 60))) + " " + phrase * (rng.randint(110, 170) // len(phrase) + 1) + " ".join(_words(rng, 30)), 1, ""))
    got = {r.id: (bytes(r.kept), r.starts, r.ends) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {k: v for k, v in _without_repeats({i: t.encode() for i, t, _, _ in rows}).items() if v[1]}
    assert got == want and len(want) > 30


def test_repeats_of_empty_tables_and_repeated_ids(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a" * 30 + "b" * 90, 0, "")] * 3 + [(2, "b" * 90, 0, "")]
    assert remove_repeats(spark.createDataFrame(rows, SCHEMA)).count() == 0
