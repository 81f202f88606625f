"""Mixing sources to target weights by dependent rounding.

Each source is to contribute a target number of words. A target of 1.3 times what the
source has means every document once and, for a fraction of 0.3, once more. The
fractions are rounded together, not one by one: what one document's rounding takes too
much or too little, in words, is passed on to the next smaller documents until theirs
are whole as well. Blocks of documents are rounded in parallel; each leaves one
fraction, and these residuals are rounded among themselves in the same way, up a
reduction tree, until none is left. A source's words then miss its target by about one
small document; by up to its largest one if that outweighs what a block can even out.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.storage import settled

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources take the weights in turn, in code point order with null last. Together they
    are to give ``total_share`` of all words; none gives more than ``max_copies`` times
    its own, and what it cannot give is shared among the others by weight. In the end
    every source below its limit gets the same words per unit of weight: the one level
    at which all limits and shares add up. The table has one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = totals.withColumn("w", weight).withColumn("limit", F.col("source_size") * float(max_copies))
    by_level = Window.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) * total_share - F.sum("limit").over(by_level) + F.col("limit")
    open_weight = F.sum("w").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / open_weight)
    at_limit = F.col("limit") <= F.col("level") * F.col("w")
    shared = F.max(F.when(~at_limit, F.col("level"))).over(everything)
    target = F.when(at_limit, F.col("limit")).otherwise(shared * F.col("w"))
    return levels.select("source", F.col("source_size").cast("long"), target.alias("target"))


def _rounding(last_level: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda items: _round_together(items, last_level)


def _round_together(items: pd.DataFrame, last_level: bool) -> pd.DataFrame:
    """Round the fractions of one block, largest documents first, by their fixed draws.

    ``extra`` becomes 0 or 1. Below the last level, the smallest document with words stays
    open and takes on what is still owed."""
    items = items.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], ignore_index=True)
    owed, extras, opens = 0.0, [], []
    ends = int((items["size"] > 0).sum()) - 1
    for k, (size, share, draw) in enumerate(zip(items["size"].tolist(), items["share"].tolist(), items["draw"].tolist())):
        wish = share + (owed / size if size else 0.0)
        is_open = k == ends and not last_level
        extra = 0 if is_open else int(draw < wish)
        owed = (wish - extra) * size if size else owed
        extras.append(extra)
        opens.append(is_open)
        if is_open:
            items.loc[k, "share"] = wish
    return items.assign(extra=extras, open=opens)


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = 20_000,
    **targets: object,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies`` (0 to the most copies allowed).

    The draws follow from the document ids, so a rerun takes the same documents. A
    document of size 0 is rounded by its own draw alone; a source without words has
    target 0 and gives no copies. Rows that repeat an id are each rounded.
    """
    sized = settled(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.cast("long").alias("size")))
    goals = source_targets(sized, **targets)
    blocks = sized.groupBy(F.col("source").alias("_s")).agg((F.count(F.lit(1)) / block_rows).cast("long").alias("_blocks"))
    goals = goals.join(blocks, F.col("source").eqNullSafe(F.col("_s"))).select(F.col("source").alias("_source"), "source_size", "target", "_blocks")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = sized.join(goals, F.col("source").eqNullSafe(F.col("_source")))
    whole = F.floor(rate).cast("int")
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    block = F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.col("_blocks") + 1)
    items = joined.select(
        "doc_id", "source", "size", "source_size", "target", whole.alias("whole"), (rate - whole).alias("share"), draw.alias("draw"), block.alias("block")
    )
    columns = "doc_id long, source string, size long, source_size long, target double, whole int, share double, draw double, block long"
    levels, most = 1, blocks.agg(F.max("_blocks")).first()[0] or 0
    while most:
        levels, most = levels + 1, most // block_rows
    closed = []
    for level in range(levels):
        last = level == levels - 1
        done = items.groupBy("source", "block").applyInPandas(_rounding(last), f"{columns}, extra int, open boolean")
        if not last:
            done = settled(done)
            items = done.where("open").drop("extra", "open").withColumn("block", F.floor(F.col("block") / block_rows))
            done = done.where("not open")
        closed.append(done)
    result = closed[0]
    for more in closed[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))
