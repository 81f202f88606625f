"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "raw_mock_data",
    "csv_lines",
    "dim_customer",
    "dim_seller",
    "dim_supplier",
    "dim_product",
    "dim_store",
    "dim_date",
    "fact_sales",
)


def duckdb_result(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("2num", float(v))
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("1nan",)
        return ("2num", f)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("3str", v.isoformat()[:10])
    if isinstance(v, (list, tuple)):
        return ("4list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("5map", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    return ("3str", str(v))


def _close(a, b, rel=1e-6) -> bool:
    if a == b:
        return True
    if a[0] == "2num" and b[0] == "2num":
        x, y = a[1], b[1]
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return False


def _sort_key(row):
    return tuple((k[0], round(k[1], 4)) if k[0] == "2num" else k for k in row)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    cols, expected = duckdb_result(sql, data_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    g = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:2]}"
