"""Roots and proofs against a plain tree held in lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from petstar.llm.merkle_manifest import folded, leaf_hash, proof_hash, row_proofs


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root, and for every leaf its siblings as (left, right) per level."""
    level, at, paths = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, i in enumerate(at):
            first = i // 16 * 16
            paths[k].append(("".join(level[first:i]), "".join(level[i + 1 : first + 16])))
        level, at = [H(*level[i : i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], paths


def _expected(rows):
    groups = {}
    for key, group, leaf in rows:
        groups.setdefault("" if group is None else "=" + group, []).append((key, leaf))
    names = sorted(groups, key=str.encode)
    trees = {g: _tree([leaf for _, leaf in sorted(groups[g], key=lambda r: (r[0] is not None, *r))]) for g in names}
    root, above = _tree([trees[g][0] for g in names])
    out = {}
    for g, upper in zip(names, above):
        for (key, leaf), path in zip(sorted(groups[g], key=lambda r: (r[0] is not None, *r)), trees[g][1]):
            out[key, leaf] = (trees[g][0], root, path + upper)
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17}, {"a": 4500, "b": 1, "": 257, None: 256}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 5003, g, H(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    found = row_proofs(spark.createDataFrame(rows, "id long, group string, leaf string").repartition(7))
    whole = found.select("*", proof_hash(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    want = _expected(rows)
    assert len(whole) == len(rows)
    for r in whole:
        subroot, root, path = want[r.id, r.leaf]
        assert (r.subroot, r.root, [tuple(s) for s in r.path]) == (subroot, root, path)
        assert r.again == root and r.proof == H(*[side for s in path for side in s])


def test_repeated_null_and_missing_rows(spark):
    schema = "id long, group string, leaf string, path string, place long, tree string"
    rows = [(1, "a", H("x"), "p", 3, "t")] * 3 + [(None, "a", H("y"), None, None, None), (2, None, H("z"), "", 0, "")]
    narrow = spark.createDataFrame(rows, schema).drop("path")
    found = row_proofs(narrow).select("*", folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert len(found) == 5 and {r.again for r in found} == {found[0].root}
    assert sorted((r.place or -1, r.tree or "") for r in found) == [(-1, ""), (-1, ""), (3, "t"), (3, "t"), (3, "t")]
    assert row_proofs(spark.createDataFrame([], schema).drop("path")).count() == 0


def test_leaves_tell_rows_apart(spark):
    rows = spark.createDataFrame([(12, "é", None), (1, "2é", None), (None, "", "-"), (None, None, "-")], "a long, b string, c string")
    got = [r[0] for r in rows.select(leaf_hash(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [H("2:12", "2:é", "-"), H("1:1", "3:2é", "-"), H("-", "0:", "1:-"), H("-", "-", "1:-")]
