"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned that spreads the vectors evenly over the corners of a cube, so
that the signs of the rotated components make balanced binary codes. Near vectors
differ in few bits, and hence agree in at least one of several substrings of the code:
each substring is the key of one hash table. Vectors that meet in a table are compared
with their original components. A crowded table entry is compared in tiles of bounded
size, so nothing is left out and no task holds a whole entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.operators.components import connected_components
from petstar.llm.storage import settled
from petstar.llm.vectors import matrix, usable_vectors


@dataclass(frozen=True)
class RotationCodes:
    """Centre and projection whose signs are the code, cut into ``tables`` substrings."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int

    def substrings(self, unit: np.ndarray) -> np.ndarray:
        """One integer per vector (row) and table (column)."""
        bits = (unit - self.centre) @ self.projection > 0
        parts = np.array_split(bits, self.tables, axis=1)
        return np.stack([p @ (1 << np.arange(p.shape[1])) for p in parts], axis=1).astype(np.int64)


def learn_codes(unit: np.ndarray, bits: int = 64, tables: int = 5, rounds: int = 50) -> RotationCodes:
    """Principal components, then turns of code and rotation until the signs fit."""
    centre = unit.mean(axis=0)
    _, _, axes = np.linalg.svd(unit - centre, full_matrices=False)
    axes = axes[:bits].T
    reduced = (unit - centre) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((axes.shape[1],) * 2))
    for _ in range(rounds):
        signs = np.where(reduced @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(reduced.T @ signs)
        rotation = u @ vt
    return RotationCodes(centre, axes @ rotation, tables)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def _links_in_tile(unit: np.ndarray, codes: np.ndarray, table: int, side: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of a tile are linked and counted here: near enough, not met in an
    earlier table, and from different sides if the tile has two."""
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if side.min() != side.max():
        linked &= side[:, None] != side[None, :]
    for earlier in range(table):
        linked &= codes[:, None, earlier] != codes[None, :, earlier]
    return linked


def _smallest_reached(linked: np.ndarray) -> np.ndarray:
    """The first row that each row reaches over links inside the tile."""
    reached = np.arange(len(linked))
    while True:
        near = np.where(linked, reached[None, :], len(linked)).min(axis=1)
        near = np.minimum(reached, near)
        if np.array_equal(near, reached):
            return reached
        reached = near


def near_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    sample_rows: int = 10_000,
    tile_rows: int = 1024,
    pack_rows: int = 20_000,
) -> DataFrame:
    """One row per id: ``n_links`` (vectors of the same label with at least this cosine),
    ``component_id`` (the smallest id reached over links) and ``kept``.

    Codes are learned on at most ``sample_rows`` vectors; every vector is indexed. Rows
    with a null label, and vectors that are null, zero or hold null or non-finite
    components, link with nothing. Shorter vectors count as padded with zeros; of rows
    that repeat an id, the smallest usable vector counts.
    """
    ids = vectors.select(F.col(id_col).cast("long").alias("vec_id")).distinct()
    labelled = vectors.where(F.col(label_col).isNotNull()).select(id_col, vector_col, F.col(label_col).cast("string").alias("label"))
    usable = usable_vectors(labelled, id_col, vector_col, "label").where(F.exists("vector", lambda x: x != 0))
    usable = settled(usable.withColumn("id", F.col("id").cast("long")))
    total, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not total:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = usable.orderBy(F.xxhash64(F.lit("sample"), "id"), "id").limit(sample_rows).select("vector").toArrow()
    codes = learn_codes(_unit(matrix(sample["vector"], width)))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = codes.substrings(_unit(matrix(batch["vector"], width)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, codes.tables), pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    indexed = usable.select("id", "label", "vector").mapInArrow(coded, "id long, label string, vector array<double>, codes array<long>")
    entry = ["label", "table", "code"]
    rows = indexed.select("*", F.posexplode("codes").alias("table", "code"))
    crowded = rows.groupBy(*entry).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.floor((F.col("n") - 1) / tile_rows) + 1
    own = F.pmod(F.xxhash64(F.lit("tile"), "id"), blocks)
    tiles = rows.join(crowded, entry).select(
        "id", "vector", "codes", *entry, own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    )
    tile = [*entry, F.least("own", "other"), F.greatest("own", "other")]
    packs = total * codes.tables // pack_rows + 1
    packed = tiles.select(
        F.pmod(F.xxhash64(F.lit("pack"), *tile), F.lit(packs)).alias("pack"), F.xxhash64(*tile).alias("tile"), "id", "vector", "codes", "table", "own"
    )

    def compare(pack: pa.Table) -> pa.Table:
        pack = pack.sort_by([("tile", "ascending"), ("id", "ascending")])
        key, found, side, table = (pack[c].to_numpy() for c in ("tile", "id", "own", "table"))
        unit, substrings = _unit(matrix(pack["vector"], width)), matrix(pack["codes"], codes.tables).astype(np.int64)
        starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if key[0] > 0 else key[0] + 1))
        out = []
        for a, b in zip(starts, [*starts[1:], len(key)]):
            if b - a > 1:
                linked = _links_in_tile(unit[a:b], substrings[a:b], table[a], side[a:b], least_cosine)
                n = linked.sum(axis=1)
                if n.any():
                    some = n > 0
                    out.append((found[a:b][some], n[some], found[a:b][_smallest_reached(linked)][some]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("id", "n", "reached"), columns)})

    links = settled(packed.groupBy("pack").applyInArrow(compare, "id long, n long, reached long"))
    counts = links.groupBy(F.col("id").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    groups = groups.select(F.col("id").alias("vec_id"), F.col("component").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
