"""Publishing tables, and how a database table is read in parts."""

from petstar.sinks.tables import CatalogTarget, JdbcTarget


def test_new_version_replaces_the_old_one(spark, tmp_path):
    def target():
        return CatalogTarget(root=str(tmp_path / "tables"))

    first, second = spark.range(3), spark.range(5)
    target().write(first, "versions_check")
    assert target().write(second, "versions_check").count() == 5
    renamed = second.withColumnRenamed("id", "number")
    assert target().write(renamed, "versions_check").columns == ["number"]


def test_every_partition_is_of_the_new_version(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2021-01"), (2, "2021-02")], "v int, month string")
    for part, expected in ((rows, {(1, "2021-01"), (2, "2021-02")}), (rows.where("v = 1").selectExpr("v + 9 as v", "month"), {(10, "2021-01")})):
        stored = CatalogTarget(root=str(tmp_path / "tables")).write(part, "months_check", partition_by=("month",))
        assert set(map(tuple, stored.collect())) == expected


def test_database_tables_are_read_in_ranges_of_a_column():
    target = JdbcTarget("jdbc:some:db", {"user": "u"}, read_bounds={"fact_sales": ("date_key", 20190101, 20240630, 64)})
    plain = {"user": "u", "url": "jdbc:some:db", "dbtable": "dim_date"}
    assert target.read_options("dim_date") == plain
    ranges = {"partitionColumn": "date_key", "lowerBound": "20190101", "upperBound": "20240630", "numPartitions": "64"}
    assert target.read_options("fact_sales") == {**plain, "dbtable": "fact_sales", **ranges}
