"""What a database target passes to Spark's writer, seen without a database."""

from unittest.mock import MagicMock

from petstar.sinks.tables import JdbcTarget


def test_table_options_reach_the_writer():
    df = MagicMock()
    writer = df.write.format.return_value.mode.return_value
    writer.option.return_value = writer
    engine = "ENGINE = MergeTree() ORDER BY tuple()"
    JdbcTarget("jdbc:example:shop", {"driver": "example.Driver"}, create_table_options=engine, num_partitions=4).write(df, "mart_time_sales")

    df.write.format.assert_called_once_with("jdbc")
    df.write.format.return_value.mode.assert_called_once_with("overwrite")
    assert dict(call.args for call in writer.option.call_args_list) == {
        "url": "jdbc:example:shop",
        "dbtable": "mart_time_sales",
        "driver": "example.Driver",
        "createTableOptions": engine,
        "numPartitions": "4",
    }
    writer.save.assert_called_once_with()
