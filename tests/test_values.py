"""Dates and numbers in text: what parses and what does not."""

import datetime

from petstar.functions.parse import parse_date, parse_double, parse_int
from petstar.operators.dedup import one_row_per_key


def _parsed(spark, parse, texts):
    return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(parse("t")).collect()]


def test_dates_are_month_day_year_and_nothing_else(spark):
    texts = ["1/5/2021", "01/05/2021", "1/5/2021\n", "1/5/2021\t", "1/5/2021 ", " 1/5/2021", "2/30/2021", "2021-01-05", None]
    day = datetime.date(2021, 1, 5)
    assert _parsed(spark, parse_date, texts) == [day, day] + [None] * 7


def test_only_spaces_may_stand_around_numbers(spark):
    assert _parsed(spark, parse_int, [" 42 ", "-3.7", "42\n", "\t42", "two", "3000000000"]) == [42, -3, None, None, None, None]
    assert _parsed(spark, parse_double, [" 12,5 ", "1e2", "12.5\n", "12.5\t", "1,234.5"]) == [12.5, 100.0, None, None, None]


def test_all_attributes_come_from_one_row(spark):
    rows = [("k", "b", None), ("k", "a", 2), ("k", "a", 2), ("k", None, 9), ("j", "x", 1)]
    df = spark.createDataFrame(rows, "key string, name string, age int")
    got = one_row_per_key(df, "key", ["name", "age"])
    assert sorted(map(tuple, got.collect())) == [("j", "x", 1), ("k", None, 9)]
    assert "SortAggregate" not in df.select("key", "name", "age").distinct()._jdf.queryExecution().toString()
