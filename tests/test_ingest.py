"""Loading CSV export lines into raw rows, checked against Python's own CSV reader."""

import csv
import io
import os

import pyarrow.parquet as pq
import pytest

from petstar import runs
from petstar.plans.ingest import raw_from_csv_lines
from petstar.sources.csv_lines import read_csv_files
from petstar.sources.tables import read_table


def _python_records(data_dir):
    """Every record of every export, parsed by the csv module from the joined lines."""
    files = {}
    for r in pq.read_table(os.path.join(data_dir, "csv_lines.parquet")).to_pylist():
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    out = []
    for name, lines in files.items():
        text = "\n".join(line for _, line in sorted(lines))
        reader = csv.reader(io.StringIO(text, newline=""))
        next(reader)
        out.extend((name, *rec) for rec in reader if rec)
    return out


@pytest.mark.parametrize("split_bytes", ["4k", "128m"])
def test_csv_files_give_the_same_rows_as_their_lines(spark, sf001, tmp_path, split_bytes):
    """One large file beside small ones, read whole and split over many tasks."""
    lines = read_table(spark, sf001, "csv_lines")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for k, (name, rows) in enumerate(by_file.items()):
        (tmp_path / name).write_text("".join(line + ("\r\n" if k == 0 else "\n") for _, line in sorted(rows)), newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = raw_from_csv_lines(read_csv_files(spark, str(tmp_path))).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(repr, got)) == sorted(map(repr, raw_from_csv_lines(lines).collect()))


RECORD = ",".join(["1"] + ["v"] * 49)
