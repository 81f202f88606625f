"""Streams end with the same tables as the batch jobs, and a restart adds nothing."""

import datetime
import os

import pyarrow.parquet as pq

from petstar import runs
from petstar.plans import star as S
from petstar.sources.tables import read_table
from petstar.streaming import jobs as ST
from petstar.streaming.state import KeyedLog


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_stream_equals_batch_fact_and_restart_adds_nothing(spark, odd):
    first = runs.streaming_fact_build(spark, odd)
    batch = S.build_fact_sales(read_table(spark, odd, "raw_mock_data"))
    _same(first.select(*batch.columns), batch)
    again = runs.streaming_fact_build(spark, odd)
    _same(again.select(*batch.columns), batch)


def test_dedup_keeps_one_row_per_sale_key(spark, odd):
    out = runs.streaming_sale_dedup(spark, odd)
    fact = read_table(spark, odd, "fact_sales")
    assert out.count() == fact.select("sale_key").distinct().count()
    assert out.select("sale_key").distinct().count() == out.count()
    # Every kept row is a row of the fact.
    assert out.select(*fact.columns).exceptAll(fact).count() == 0
    assert runs.streaming_sale_dedup(spark, odd).count() == out.count()


def test_stream_reads_no_other_table_whose_name_starts_alike(spark, tmp_path, odd):
    sales = pq.read_table(os.path.join(odd, "fact_sales.parquet"))
    for name in ("fact_sales.parquet", "fact_sales.parquet_old.parquet"):
        pq.write_table(sales, tmp_path / name)
    got = runs.streaming_monthly_revenue(spark, str(tmp_path))
    _same(got, ST.monthly_revenue(read_table(spark, odd, "fact_sales")))


def test_stream_over_files_arriving_one_by_one(spark, tmp_path, odd):
    """Sales split into several files, taken one file per micro-batch."""
    fact = read_table(spark, odd, "fact_sales")
    landing = str(tmp_path / "landing")
    for part in fact.randomSplit([1.0, 1.0, 1.0], seed=7):
        part.coalesce(1).write.mode("append").parquet(landing)
    stream = ST.read_table_stream(spark, landing, fact.schema, max_files=1)
    log = KeyedLog(str(tmp_path / "monthly"), ("year", "month"))
    ST.upsert_keyed(ST.monthly_revenue(stream), log, str(tmp_path / "ck"))
    got = log.current(spark, ST.monthly_revenue(stream).schema)
    expected = ST.monthly_revenue(fact)
    _same(got, expected)


def test_late_sales_join_spells_of_buying(spark, tmp_path):
    """Made-up sales, one file per micro-batch: the last one closes the gap between two spells."""
    schema = "customer_key string, sale_dt date, sale_total_price_num double"
    landing, log = str(tmp_path / "sales"), KeyedLog(str(tmp_path / "days"), ("customer_key", "sale_dt"))

    def spells_after(*sales):
        rows = [(c, datetime.date.fromisoformat(d) if d else None, p) for c, d, p in sales]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = ST.customer_sale_days(ST.read_table_stream(spark, landing, spark.createDataFrame([], schema).schema))
        ST.upsert_keyed(stream, log, str(tmp_path / "progress"))
        got = ST.buying_spells(log.current(spark, stream.schema)).orderBy("customer_key", "first_dt").collect()
        return [(r[0], str(r[1]), str(r[2]), *r[3:]) for r in got]

    assert spells_after(("a", "2021-01-01", 1.1), ("a", "2021-03-01", 2.2), ("b", "2021-01-01", None), ("b", None, 5.0)) == [
        ("a", "2021-01-01", "2021-01-01", 1, 1, 1.1),
        ("a", "2021-03-01", "2021-03-01", 1, 1, 2.2),
        ("b", "2021-01-01", "2021-01-01", 1, 1, None),
    ]
    # 30 days after the first sale and 29 before the second.
    assert spells_after(("a", "2021-01-31", 0.1), ("a", "2021-01-31", 0.1)) == [
        ("a", "2021-01-01", "2021-03-01", 3, 4, 3.5),
        ("b", "2021-01-01", "2021-01-01", 1, 1, None),
    ]
