"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; the result is
written as Parquet and read again as the next stage's ``docs``. All stages but the last
keep the columns of ``documents``. Empty input gives empty output at every stage. Rows that
repeat an id, or have none, are documents of their own at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.llm import bpe, language_id, minhash_dedup, mixing, suffix_dedup
from petstar.llm.runs import byte_bpe_file
from petstar.llm.storage import new_folder, written
from petstar.operators.lineage import shuffles_removed
from petstar.sources.tables import read_table


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of its own for every row. It is the id where ids are
    unique; otherwise rows are numbered and stored, so that the numbers stay."""
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.limit(1).count():
        return written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    return docs.withColumn("_row", F.col("doc_id").cast("long"))


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in no language: null, or without any letter. Documents without
    a language label get the predicted one."""
    found = docs.withColumn("_found", language_id.identify(F.col("text"), language_id.train(docs)))
    spoken = F.col("text").rlike(r"\p{L}")
    named = F.coalesce("lang", F.nullif(F.col("_found.lang"), F.lit(language_id.UNDETERMINED)))
    return found.where(spoken).withColumn("lang", named).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = with_row_key(docs)
    groups = minhash_dedup.near_duplicate_groups(rows, id_col="_row")
    dropped = groups.where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or an earlier part of the same, has too.
    Characters that are cut in half go whole; texts that lose everything go."""
    rows = with_row_key(docs)
    cut = suffix_dedup.remove_repeats(rows, id_col="_row", as_text=True).select(F.col("id").alias("_row"), F.col("kept").alias("_kept"))
    text = F.coalesce("_kept", "text")
    length = F.length("_kept").cast(docs.schema["n_chars"].dataType)
    shorter = rows.join(cut, "_row", "left").withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(length))
    return shorter.withColumn("text", text).where("_kept is null or _kept <> ''").select(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    rows = with_row_key(docs)
    words = F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0))
    taken = mixing.mix_sources(rows, words, id_col="_row").where("copies > 0")
    copies = taken.select(F.col("doc_id").alias("_row"), F.col("copies").alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encode_checked(F.col("text"), byte_bpe_file()).alias("found"))
    return encoded.select("doc_id", "lang", "source", F.size("found.ids").cast("long").alias("n_tokens"), "found.exact", "found.ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_a_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("mix", mixed_by_source),
    ("tokens", as_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result stays in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"pipeline-{name}")
        with shuffles_removed(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
