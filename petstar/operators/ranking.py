"""Global dense rank without an unbounded single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here the
distinct sort tuples are sorted by Spark's range-partitioned sort instead; inside each
sorted partition ``monotonically_increasing_id`` numbers the tuples in order (partition
index in the upper bits, position below), a per-partition count table gives each
partition its offset, and the rank of a tuple is its offset plus its position. The
ranked tuples are joined back to the rows on the sort columns, null-safe, so ties share
a rank and the rank is dense.

The numbered tuples are kept once in the checkpoint folder, so that offsets and ranks
read the same partitioning. The offset table has one row per sort partition: its size is
bounded by the shuffle partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.operators.lineage import materialize

_POSITION_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """One sort column: direction and where NULLs go."""

    column: str
    descending: bool = True
    nulls_first: bool = False

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def desc(column: str) -> SortKey:
    """Highest first, NULL last."""
    return SortKey(column, descending=True, nulls_first=False)


def dense_rank_global(df: DataFrame, keys: Sequence[SortKey], rank_col: str) -> DataFrame:
    """Add ``rank_col`` (int): the dense rank of each row's sort tuple over all rows.

    ``df`` is read twice; pass a table that is cheap to read again."""
    cols = [k.column for k in keys]
    in_order = df.select(*cols).distinct().orderBy(*[k.expr() for k in keys])
    numbered = materialize(in_order.withColumn("_pos", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_part", F.shiftright("_pos", _POSITION_BITS))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sort partition, so one window task is fine.
    ahead = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    position = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    ranked = numbered.join(F.broadcast(counts.select("_part", ahead.alias("_offset"))), "_part").select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)],
        (F.col("_offset") + position + 1).cast("int").alias(rank_col),
    )
    same = [df[c].eqNullSafe(ranked[f"_k{i}"]) for i, c in enumerate(cols)]
    return df.join(ranked, same, "inner").select(*[df[c] for c in df.columns], ranked[rank_col])


def top_n_with_dense_rank(
    df: DataFrame, keys: Sequence[SortKey], tie_breaker: str, n: int, rank_col: str
) -> DataFrame:
    """The ``n`` rows first in (sort keys, tie_breaker) order, with their global dense rank.

    Every tuple ranked above a row of the top ``n`` belongs to a row that precedes
    it, so the dense rank over the ``n`` rows equals the rank over all rows. Spark
    plans the limit as a per-partition top-n and a merge of those, never a full sort.
    """
    order = [k.expr() for k in keys] + [F.col(tie_breaker).asc_nulls_last()]
    top = df.orderBy(*order).limit(n)
    # At most n rows: the window runs over a bounded, already small set.
    w = Window.orderBy(*[k.expr() for k in keys])
    return top.withColumn(rank_col, F.dense_rank().over(w).cast("int"))


def ntile_global(df: DataFrame, keys: Sequence[SortKey], unique_col: str, n: int, tile_col: str) -> DataFrame:
    """Add ``tile_col``: ``ntile(n)`` over all rows in (keys, unique_col) order.

    Rows with a NULL first sort column get a NULL tile and do not count. The row
    number is the global dense rank over the sort keys plus a unique tie-breaker, so
    no single task sees all rows; tile sizes differ by at most one, larger first.
    """
    measure = keys[0].column
    present = df.where(F.col(measure).isNotNull())
    numbered = dense_rank_global(present, [*keys, SortKey(unique_col, descending=False)], "_rn")
    total = present.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    # One-row aggregate: broadcasting it is bounded.
    j = numbered.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    q = F.floor(F.col("_total") / n)
    r = F.col("_total") % n
    big = r * (q + 1)
    rn = F.col("_rn")
    tile = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(F.floor((rn - big - 1) / q) + r + 1)
    tiled = j.select(*[F.col(c) for c in df.columns], tile.cast("int").alias(tile_col))
    missing = df.where(F.col(measure).isNull()).withColumn(tile_col, F.lit(None).cast("int"))
    return tiled.unionByName(missing)
