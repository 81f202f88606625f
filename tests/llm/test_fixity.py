"""Damage to one replica is found, record by record, and nothing else is reported."""

import random

import pytest
from pyspark.sql import functions as F

from petstar.llm.fixity import archive_pages, fixity_audit, placed_records, record_hash

SCHEMA = "page_id long, url string, html string, archive string"


@pytest.fixture(scope="module")
def records(spark):
    rows = [(i, f"http://example.org/{i}", f"<p>{i}</p>" * (i % 700), "x") for i in range(1500)]
    rows += [(None, None, None, None), (2000, None, "", ""), (2001, "u", "é" * 400_000, ""), rows[4], rows[4]]
    pages = archive_pages(spark.createDataFrame(rows, SCHEMA), archive_rows=400)
    return placed_records(pages.select("*", F.octet_length("record").cast("long").alias("length"), record_hash(F.col("record")).alias("hash"))).cache()


@pytest.fixture(scope="module")
def archives(records):
    return records.drop("record")


def test_records_follow_each_other(records):
    at = {}
    for r in records.orderBy("archive", "offset").collect():
        assert r.offset == at.get(r.archive, 0) and r.length == len(r.record.encode())
        head, body = r.record.split("\r\n\r\n", 1)
        assert head.startswith("WARC/1.1\r\n") and f"Content-Length: {len(body.encode()) - 4}" in head
        at[r.archive] = r.offset + r.length
    assert records.count() == 1505


def test_damage_equals_a_comparison_of_all_records(spark, archives):
    rng = random.Random(4)
    ours = [r.asDict() for r in archives.collect()]
    theirs = [dict(r) for r in ours if rng.random() > 0.02]
    for r in theirs:
        if rng.random() < 0.03:
            r["hash"] = "damaged"
    theirs += [dict(r, offset=r["offset"] + (1 << 33), record_id=-r["record_id"]) for r in ours if r["record_id"] in (8, 1400)]
    found = fixity_audit(archives, spark.createDataFrame(theirs, archives.schema))

    def by_place(rows):
        places = {}
        for r in rows:
            places.setdefault((r["archive"], r["offset"]), []).append((r["hash"], r["record_id"]))
        return {k: sorted(v) for k, v in places.items()}

    a, b = by_place(ours), by_place(theirs)
    want = [(k[0], k[1], h[1], "missing") for k in a.keys() - b.keys() for h in a[k]] + [(k[0], k[1], h[1], "extra") for k in b.keys() - a.keys() for h in b[k]]
    want += [(k[0], k[1], x[1], "changed") for k in a.keys() & b.keys() for x, y in zip(a[k], b[k]) if x[0] != y[0]]
    assert sorted(map(str, want)) == sorted(str((r.archive, r.offset, r.record_id, r.status)) for r in found.collect())
    assert {w[3] for w in want} == {"missing", "extra", "changed"}


def test_equal_and_empty_replicas(spark, archives):
    assert fixity_audit(archives, archives).count() == 0
    assert fixity_audit(archives.limit(0), archives.limit(0)).count() == 0
    assert fixity_audit(archives, archives.limit(0)).where("status = 'missing'").count() == 1505
