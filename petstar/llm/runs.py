"""Runnable jobs over a folder of Parquet tables: ``documents``, ``embeddings``, ...

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.llm import bpe, embedding_dedup, exact_dedup, language_id, minhash_dedup, mixing, sharding, suffix_dedup, token_files, topk_search
from petstar.llm.storage import new_folder, settled
from petstar.sources.tables import read_table

SHARDS = 40
HELD_OUT = 1  # of three parts of the documents, the one that no model learns from


def byte_bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return topk_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label that nearly point the same way, with their groups."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), byte_bpe_file()).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        bpe.ids_sha256(F.col("ids")).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), byte_bpe_file()), 256).alias("decoded_sha256"),
    )


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose words are nearly the same."""
    return minhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every repeated passage of 100 bytes or more leaves of each document."""
    docs = read_table(spark, data_dir, "documents")
    cut = suffix_dedup.remove_repeats(docs).select(
        F.col("id").alias("doc_id"),
        F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("cut_sha256"),
    )
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha256"))
    none = F.lit(0).cast("long")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256")
    )


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and report what the files hold of each."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, byte_bpe_file())
    stored = token_files.read_token_files(spark, path)
    held = settled(stored.select("doc_id", "file", F.size("ids").cast("long").alias("n_tokens"), bpe.ids_crc32(F.col("ids")).alias("ids_crc32")))
    return token_files.with_starts(held).select("doc_id", "start", "n_tokens", "ids_crc32")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.mix_sources(docs, words).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == HELD_OUT
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, and its shard once one more is added."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with the same text: the one with the largest id."""
    found = exact_dedup.duplicate_texts(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
