"""Incremental loads only add, land a file whole or not at all, and add nothing on rerun."""

import pytest
from pyspark.sql import functions as F

from petstar import runs
from petstar.plans import incremental as I
from petstar.plans import star as S
from petstar.sinks.incremental import FileTable, KeyTable
from petstar.sinks.tables import CatalogTarget
from petstar.sources.tables import read_table


def test_new_csv_files_are_appended_once(spark, tmp_path, odd):
    raw = I.raw_file_table(str(tmp_path / "raw"))
    given = read_table(spark, odd, "raw_mock_data")
    raw.write_files(given)
    lines = read_table(spark, odd, "csv_lines")
    after = I.load_new_csv_files(raw, lines)
    parsed = runs.raw_csv_ingest(spark, odd)
    assert after.count() == given.count() + parsed.count()
    assert after.exceptAll(given.unionByName(parsed)).count() == 0
    again = I.load_new_csv_files(raw, lines)
    assert again.count() == after.count()


def _seed_star(spark, root, data_dir):
    dims = {}
    for name in I.DIMENSIONS:
        given = read_table(spark, data_dir, name)
        given.write.parquet(f"{root}/{name}")
        dims[name] = KeyTable(f"{root}/{name}", given.columns[0], given.schema)
    fact_given = read_table(spark, data_dir, "fact_sales")
    fact = FileTable(f"{root}/fact_sales", "source_file", fact_given.schema)
    fact.write_files(fact_given)
    return I.AppendableStar(dims, fact)


def test_star_merge_inserts_new_keys_and_new_files_once(spark, tmp_path, odd):
    star = _seed_star(spark, str(tmp_path / "star"), odd)
    batch = read_table(spark, odd, "raw_mock_data")
    counts = {r.table_name: r for r in I.merge_batch(star, batch).collect()}
    for name in I.DIMENSIONS:
        given = read_table(spark, odd, name)
        key = given.columns[0]
        built = S.BUILDERS[name](batch).select(key)
        new_keys = built.select(F.col(key).cast(given.schema[key].dataType).alias(key)).distinct().join(given.select(key), key, "left_anti").count()
        assert counts[name].rows_before == given.count()
        assert counts[name].rows_inserted == new_keys
        merged = star.read(spark, name)
        assert merged.select(key).distinct().count() == merged.count()
    fact_before = read_table(spark, odd, "fact_sales")
    known = fact_before.select("source_file").distinct().withColumnRenamed("source_file", "raw_file")
    expected_new = batch.join(known, "raw_file", "left_anti").count()
    assert counts["fact_sales"].rows_inserted == expected_new
    again = {r.table_name: r.rows_inserted for r in I.merge_batch(star, batch).collect()}
    assert set(again.values()) == {0}



def test_new_raw_rows_are_found_and_written_without_a_shuffle(spark, tmp_path, sf001):
    given = read_table(spark, sf001, "raw_mock_data")
    warehouse = I.IncrementalWarehouse(spark, str(tmp_path / "tables"), CatalogTarget(root=str(tmp_path / "published")))
    warehouse.raw.write_files(given, in_file_order=True)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables of any size
    try:
        rows = warehouse.unmerged()
        assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows.count() == given.count()
    assert rows.select(given.columns).exceptAll(given).count() == 0
    I.merge_batch(warehouse.star, rows, in_file_order=True)
    assert warehouse.star.fact.read(spark).count() == given.count()
    assert warehouse.unmerged().isEmpty()
