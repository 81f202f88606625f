"""Exact top-k search by tiled matrix products.

Queries and candidates are dealt into groups of bounded size. Every pair of groups is
one tile: a matrix product in one task, from which only each query's best k leave. The
lists of a query meet in a merge tree that joins a bounded number of them at a time.
The result is that of comparing every query with every candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.storage import settled
from petstar.llm.vectors import matrix, usable_vectors

EXACT = float(1 << 53)  # integers up to here are exact in double precision
LONG = (-(1 << 63), (1 << 63) - 1)


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of each query's best k other candidates; ``ids`` ascend.

    A score and a column make one number, so that equal scores fall to the smaller id.
    Where that number could pass what a double holds exactly, Python's integers take over.
    """
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    width = len(ids)
    if (bound + 1) * (width + 1) < EXACT:
        scores = queries @ vectors.T
        ranked = scores * width + np.arange(width - 1, -1, -1)
        ranked[query_ids[:, None] == ids[None, :]] = -np.inf
    else:
        scores = queries.astype(np.int64).astype(object) @ vectors.astype(np.int64).astype(object).T
        ranked = scores * width + np.arange(width - 1, -1, -1).astype(object)
        ranked[query_ids[:, None] == ids[None, :]] = -float("inf")
    if width > k:
        columns = np.argpartition(ranked, width - k, axis=1)[:, width - k :] if ranked.dtype != object else np.argsort(ranked, axis=1)[:, width - k :]
    else:
        columns = np.tile(np.arange(width), (len(queries), 1))
    rows = np.repeat(np.arange(len(queries)), columns.shape[1])
    columns = columns.ravel()
    other = query_ids[rows] != ids[columns]
    rows, columns = rows[other], columns[other]
    return rows, columns, np.clip(scores[rows, columns], *LONG) if scores.dtype == object else scores[rows, columns]


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    query_rows: int = 2048,
    tile_rows: int = 16384,
    merge_lists: int = 32,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best
    candidates: all other rows, by inner product of the quantised vectors, ties to the
    smaller id.

    ``is_query`` is a condition on the column ``id``. Vectors that are null or hold
    null or non-finite components take no part; shorter vectors count as padded with
    zeros; rows that repeat an id count once. Scores beyond a long stop at its limits.
    """
    usable = settled(usable_vectors(vectors, id_col, vector_col).select("id", quantised(F.col("vector"), scale).alias("vector")))
    total, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    queries = usable.where(is_query)
    groups, tiles = queries.count() // query_rows + 1, total // tile_rows + 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        own_part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("long").alias(own)
        return rows.select("id", "vector", own_part, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other))

    nothing = pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score", "part")]).empty_table()

    def tile(wanted: pa.Table, found: pa.Table) -> pa.Table:
        if not len(wanted) or not len(found):
            return nothing
        ids, query_ids = found["id"].to_numpy(), wanted["query_id"].to_numpy()
        order = np.argsort(ids)
        rows, columns, scores = best_in_tile(matrix(wanted["query"], width), query_ids, matrix(found["vector"], width)[order], ids[order], k)
        part = found["tile"][0].as_py()
        return pa.table({
            "query_id": pa.array(query_ids[rows], pa.int64()),
            "vec_id": pa.array(ids[order][columns], pa.int64()),
            "score": pa.array(scores.astype(np.int64), pa.int64()),
            "part": pa.array(np.full(len(rows), part), pa.int64()),
        })

    # Both sides come from one table; the queries' columns get names of their own.
    left = dealt(queries, "group", groups, "tile", tiles).toDF("query_id", "query", "g", "t").groupBy("g", "t")
    right = dealt(usable, "tile", tiles, "group", groups).groupBy("group", "tile")
    lists = left.cogroup(right).applyInArrow(tile, "query_id long, vec_id long, score long, part long")
    best = [F.col("score").desc(), F.col("vec_id")]
    while tiles > 1:
        tiles = -(-tiles // merge_lists)
        lists = lists.withColumn("part", F.floor(F.col("part") / merge_lists))
        merged = Window.partitionBy("query_id", "part").orderBy(*best)
        lists = lists.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k).drop("rank")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(*best)).alias("rank")
    return lists.select("query_id", ranked, "vec_id", "score")
