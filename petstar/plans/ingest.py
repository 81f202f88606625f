"""Loading CSV exports into the raw sale table.

The exports arrive as physical lines (file name, line number, text). Records are
reassembled and parsed on the executors (see ``petstar.sources.csv_lines``); a
record with the wrong number of fields raises inside the task that meets it, so the
write that consumes the plan fails and the previously published raw table stays as
it was. Nothing is trimmed or typed: the raw table keeps the exported text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.sinks.tables import TableTarget
from petstar.sources.csv_lines import DEFAULT_CHUNK_LINES, lines_to_raw, read_csv_files
from petstar.sources.schema import RAW_COLUMNS


def raw_from_csv_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """CSV lines -> raw sale rows (raw_file + the 50 columns as text), one per record.

    Evaluating the result fails with an error naming the file and line of the first
    malformed record a task meets.
    """
    parsed = lines_to_raw(lines, chunk_lines)
    guard = F.when(
        F.col("malformed"),
        F.raise_error(
            F.concat(
                F.lit("malformed CSV record (wrong field count) in "),
                F.col("raw_file"),
                F.lit(" at line "),
                F.col("record_line_no").cast("string"),
            )
        ),
    )
    # The guard is evaluated for every row; its value (always NULL) is dropped.
    checked = parsed.withColumn("_guard", guard.cast("string")).where(F.col("_guard").isNull())
    return checked.select(*RAW_COLUMNS)


def load_csv_folder(spark: SparkSession, folder: str, target: TableTarget, named_by_folder: bool = False) -> DataFrame:
    """Replace the raw sale table by the records of all CSV exports in ``folder``. One
    malformed record fails the load and leaves the table as it was."""
    return target.write(raw_from_csv_lines(read_csv_files(spark, folder, named_by_folder)), "raw_mock_data")
