"""CSV exports held as physical lines: reassemble records and parse them.

A quoted value may contain a line break, so one record can span several lines.
A line starts a new record exactly when the number of quote characters on all
earlier lines of its file is even (a doubled quote inside a value adds two). That
parity is a prefix sum over line numbers, computed in two levels so that no task
holds more than one chunk of a file, however large the file:

1. per (file, chunk of lines): the parity of the chunk, then a prefix over the
   chunks of the file (one row per chunk);
2. per chunk: a running sum over its lines, offset by the earlier chunks.

Lines are then grouped by the line number of their record's first line, joined
with line breaks and parsed by ``from_csv`` with the export's dialect: comma
separated, ``"`` quotes, doubled quotes, unquoted empty is NULL, ``""`` is the
empty string, nothing trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petstar.sources.schema import CSV_COLUMNS

DEFAULT_CHUNK_LINES = 1 << 18

# Reader options matching the exports; NUL as null marker keeps "" apart from NULL.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

_PARSE_SCHEMA = ", ".join(f"`{c}` string" for c in CSV_COLUMNS) + ", `_corrupt` string"


def file_lines(text: DataFrame, named_by_folder: bool = False) -> DataFrame:
    """The lines that Spark's text source reads, with what ``number_lines`` needs to know
    about their files. Names are as the files have them: escapes are undone, ``+`` stays.
    With ``named_by_folder``, a file's name is that of the ``file_name=<name>`` folder
    that holds it."""
    name = F.url_decode(F.regexp_replace("_metadata.file_name", "\\+", "%2B"))
    return text.select(
        (F.col("file_name") if named_by_folder else name).alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.regexp_replace("value", "\r\\z", "").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of what ``file_lines`` gives.

    Large files are split over tasks. A line's number is the byte at which its split
    starts plus its place there: it grows within a file and is 1 for the header, which is
    all that putting records together needs.
    """
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    place = F.row_number().over(Window.partitionBy("_path", "_start").orderBy("_place"))
    return placed.select("file_name", (F.col("_start") + place).cast("long").alias("line_no"), "line")


def text_schema(named_by_folder: bool) -> str:
    return "value string, file_name string" if named_by_folder else "value string"


def read_csv_files(spark: SparkSession, path: str, named_by_folder: bool = False) -> DataFrame:
    """The CSV files of a folder (or matching a pattern) as ``file_name``, ``line_no`` and
    ``line``. Lines end in a line feed, or in a carriage return and a line feed if a file's
    lines do so."""
    text = spark.read.schema(text_schema(named_by_folder)).option("lineSep", "\n").text(path)
    return number_lines(file_lines(text, named_by_folder))


def files_with_open_quote(lines: DataFrame) -> DataFrame:
    """The ``file_name`` of files in which a quote is never closed."""
    return lines.groupBy("file_name").agg(F.sum(_quotes() % 2).alias("_odd")).where("_odd % 2 = 1").select("file_name")


def _quotes() -> Column:
    return F.length("line") - F.length(F.regexp_replace("line", '"', ""))


def assemble_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """(file_name, line_no, line) -> (file_name, record_line_no, record).

    ``record_line_no`` is the line number where the record starts; the header is
    the record that starts at line 1. A quote that is never closed fails. A blank line
    outside quotes is an empty record.
    """
    unbounded = Window.unboundedPreceding
    base = lines.select(
        "file_name",
        "line_no",
        "line",
        (_quotes() % 2).cast("long").alias("_odd"),
        F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("long").alias("_chunk"),
    )
    by_chunk = Window.partitionBy("file_name").orderBy("_chunk")
    chunk_parity = (
        base.groupBy("file_name", "_chunk")
        .agg(F.sum("_odd").alias("_chunk_odd"))
        .select(
            "file_name",
            "_chunk",
            F.coalesce(F.sum("_chunk_odd").over(by_chunk.rowsBetween(unbounded, -1)), F.lit(0)).alias("_odd_before_chunk"),
            F.sum("_chunk_odd").over(Window.partitionBy("file_name")).alias("_odd_in_file"),
        )
    )
    # An odd number of quotes in all means that one is never closed; it would pull the
    # rest of the file into one record.
    unclosed = F.raise_error(F.concat(F.lit("malformed CSV: a quote is never closed in "), F.col("file_name"))).cast("long")
    before_chunk = F.when(F.col("_odd_in_file") % 2 == 1, unclosed).otherwise(F.col("_odd_before_chunk"))
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    marked = (
        base.join(chunk_parity, ["file_name", "_chunk"])
        .withColumn(
            "_odd_before",
            before_chunk + F.coalesce(F.sum("_odd").over(in_chunk.rowsBetween(unbounded, -1)), F.lit(0)),
        )
        .withColumn("_start", F.when(F.col("_odd_before") % 2 == 0, F.col("line_no")))
        .withColumn("_last_start", F.max("_start").over(in_chunk.rowsBetween(unbounded, 0)))
    )
    # A chunk whose first lines continue a record from an earlier chunk takes that
    # record's start from the last start of the chunks before it.
    carried = (
        marked.groupBy("file_name", "_chunk")
        .agg(F.max("_start").alias("_chunk_last_start"))
        .select(
            "file_name",
            "_chunk",
            F.max("_chunk_last_start").over(by_chunk.rowsBetween(unbounded, -1)).alias("_carry"),
        )
    )
    with_record = marked.join(carried, ["file_name", "_chunk"]).select(
        "file_name",
        F.coalesce("_last_start", "_carry").alias("record_line_no"),
        "line_no",
        "line",
    )
    return (
        with_record.groupBy("file_name", "record_line_no")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
        .select(
            "file_name",
            "record_line_no",
            F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("record"),
        )
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse assembled records into raw sale rows plus a ``malformed`` flag.

    Output: raw_file, record_line_no, the 50 CSV columns as text, malformed
    (the record has the wrong number of fields; a blank one has none). The header record
    is dropped.
    """
    parsed = records.where(F.col("record_line_no") > 1).select(
        F.col("file_name").alias("raw_file"),
        "record_line_no",
        (F.col("record") == "").alias("_blank"),
        F.from_csv(F.col("record"), _PARSE_SCHEMA, CSV_OPTIONS).alias("_p"),
    )
    return parsed.select(
        "raw_file",
        "record_line_no",
        *[F.col("_p")[c].alias(c) for c in CSV_COLUMNS],
        (F.col("_blank") | F.col("_p")["_corrupt"].isNotNull()).alias("malformed"),
    )


def lines_to_raw(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """CSV lines to raw rows with a ``malformed`` flag (see ``parse_records``)."""
    return parse_records(assemble_records(lines, chunk_lines))
