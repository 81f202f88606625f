"""Embedding vectors as batches and matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``others`` of rows with an id and a vector of
    finite components. Of rows that repeat an id, the one with the smallest vector
    stands for all."""
    vector = F.col(vector_col).cast("array<double>")
    sound = ~F.coalesce(F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True))
    rows = rows.where(F.col(id_col).isNotNull() & sound)
    one = F.min(F.struct(vector.alias("vector"), *others)).alias("_r")
    return rows.groupBy(F.col(id_col).alias("id")).agg(one).select("id", "_r.*")


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out
