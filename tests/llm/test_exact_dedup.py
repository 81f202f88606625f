"""Groups of equal texts against a plain dictionary."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from petstar.llm.exact_dedup import directory, duplicate_texts

SCHEMA = "doc_id long, text string, key string, owner int, text_sha256 string"


def _expected(rows):
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(text or "", []).append(key)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest(), i == keep) for i in ids]
    return sorted(out, key=str)


def _rows():
    rng = random.Random(1)
    texts = [rng.choice("ab ") * rng.randint(0, 40) + rng.choice(["", "é", "\n"]) for _ in range(300)]
    rows = [(i, t, "", 0, "") for i, t in enumerate(texts)]
    rows += [(1000 + i, "the same text", "", 0, "") for i in range(400)]  # more than a bucket holds
    return rows + [(2000, None, None, None, None), (2001, "", "", 0, ""), (5, texts[5], "", 0, ""), (None, "no id", "", 0, ""), (None, texts[7], "", 0, ""), (3000, "x" * 200_000, "", 0, "")]


@pytest.mark.parametrize("key", [F.xxhash64, lambda text: F.shiftleft(F.length(text).cast("long"), 50), lambda text: F.lit(7)])
@pytest.mark.parametrize("bucket_bytes", [1000, 1 << 20])
def test_groups_equal_a_plain_grouping(spark, key, bucket_bytes):
    rows = _rows()
    found = duplicate_texts(spark.createDataFrame(rows, SCHEMA).repartition(5), bucket_bytes=bucket_bytes, key=key)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(rows)


def test_no_rows(spark):
    assert duplicate_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_buckets_split(spark):
    keys = [(k << 56, 10) for k in range(-128, 0)] + [(k << 40, 10) for k in range(8)]
    found = directory(spark.createDataFrame(keys, "key long, bytes long"), 40, 18)
    loads = spark.createDataFrame(keys, "key long, bytes long").withColumn("slot", F.shiftrightunsigned("key", 64 - 18).cast("int"))
    by_owner = {r[0]: r[1] for r in loads.join(found, "slot").groupBy("owner").sum("bytes").collect()}
    assert sorted(by_owner) == list(range(len(by_owner))) and sum(by_owner.values()) == 1360
    # Eight keys agree in all the bits that the directory has: they stay together.
    assert sorted(by_owner.values()) == [40] * 32 + [80]
