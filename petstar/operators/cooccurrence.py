"""Item co-occurrence counts: how many baskets hold both of two items.

A basket of ordinary size (here: a customer and its products) lists its own pairs, which
are then counted. That makes no more rows than there are pairs to count, however many
different items there are.

Baskets with more than ``item_block`` items would list very many pairs in one task. For
them, let M be the 0/1 matrix with a row per basket and a column per item; entry (a, b) of
M^T M is the count of a and b. The product is computed by blocks:

* items get a dense index in text order (so ``a < b`` by index is ``a < b`` by
  text) and fall into blocks of ``item_block`` consecutive indexes;
* baskets fall into hash groups, as many as keep the links of one group in the
  fullest item block near ``links_per_group_block``;
* one task computes M[k, i]^T M[k, j] for a basket group k and an item block pair
  i <= j, accumulating a fixed ``item_block`` x ``item_block`` count matrix, and
  emits its non-zero entries;
* a link is sent only to pairs of blocks in which its basket has links.

A task's input is the links of one basket group in two item blocks and its output
is at most ``item_block ** 2`` counts, whatever one basket or one item holds: a
basket with every item is one row of M, spread over all block pairs. Inside a task,
basket chunks are multiplied as dense float32 matrices when they are dense enough,
otherwise by expanding each basket's links in the two blocks and counting with
``bincount``; either way a chunk's work and memory are bounded.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.operators.lineage import materialize
from petstar.operators.ranking import SortKey, dense_rank_global

ITEM_BLOCK = 1024
# Links of one basket group per item block, aimed for when choosing the groups.
LINKS_PER_GROUP_BLOCK = 250_000
# Dense chunk rows, and the most expanded link pairs held at once.
DENSE_ROWS = 2048
SPARSE_PAIRS = 2_000_000

_COUNTS_SCHEMA = "_a long, _b long, _n long"


def _block_counts(pdf: pd.DataFrame, item_block: int) -> pd.DataFrame:
    """Non-zero entries of M[k, lo]^T M[k, hi] for one basket group and block pair."""
    lo = int(pdf["_lo"].iat[0])
    hi = int(pdf["_hi"].iat[0])
    rows, _ = pd.factorize(pdf["_basket"])
    cols = pdf["_col"].to_numpy(dtype=np.int64)
    blk = pdf["_blk"].to_numpy()
    a_mask = blk == lo
    b_mask = blk == hi
    a_rows, a_cols = rows[a_mask], cols[a_mask]
    b_rows, b_cols = rows[b_mask], cols[b_mask]
    counts = np.zeros(item_block * item_block, dtype=np.int64)
    if len(a_rows) and len(b_rows):
        # Baskets with links on both sides, numbered 0..n-1.
        common = np.intersect1d(a_rows, b_rows)
        a_keep = np.isin(a_rows, common)
        b_keep = np.isin(b_rows, common)
        a_r = np.searchsorted(common, a_rows[a_keep])
        b_r = np.searchsorted(common, b_rows[b_keep])
        _accumulate(counts, a_r, a_cols[a_keep], b_r, b_cols[b_keep], len(common), item_block)
    grid = counts.reshape(item_block, item_block)
    if lo == hi:
        grid = np.triu(grid, k=1)
    r, c = np.nonzero(grid)
    return pd.DataFrame(
        {"_a": lo * item_block + r.astype(np.int64), "_b": hi * item_block + c.astype(np.int64), "_n": grid[r, c]}
    )


def _accumulate(counts, a_r, a_c, b_r, b_c, n_rows, item_block) -> None:
    """Add M_a^T M_b to ``counts`` chunk by chunk of baskets."""
    a_order = np.argsort(a_r, kind="stable")
    a_r, a_c = a_r[a_order], a_c[a_order]
    b_order = np.argsort(b_r, kind="stable")
    b_r, b_c = b_r[b_order], b_c[b_order]
    a_per_row = np.bincount(a_r, minlength=n_rows)
    b_per_row = np.bincount(b_r, minlength=n_rows)
    a_start = np.concatenate(([0], np.cumsum(a_per_row)))
    b_start = np.concatenate(([0], np.cumsum(b_per_row)))
    pairs_per_row = a_per_row * b_per_row
    start = 0
    while start < n_rows:
        stop = min(n_rows, start + DENSE_ROWS)
        chunk_pairs = int(pairs_per_row[start:stop].sum())
        rows = stop - start
        if chunk_pairs * 64 >= rows * item_block * item_block:
            _dense_chunk(counts, a_r, a_c, b_r, b_c, a_start, b_start, start, stop, item_block)
        else:
            _sparse_chunk(counts, a_r, a_c, b_c, a_start, b_start, b_per_row, pairs_per_row, start, stop, item_block)
        start = stop


def _dense_chunk(counts, a_r, a_c, b_r, b_c, a_start, b_start, start, stop, item_block) -> None:
    rows = stop - start
    ma = np.zeros((rows, item_block), dtype=np.float32)
    mb = np.zeros((rows, item_block), dtype=np.float32)
    sa = slice(a_start[start], a_start[stop])
    sb = slice(b_start[start], b_start[stop])
    ma[a_r[sa] - start, a_c[sa]] = 1.0
    mb[b_r[sb] - start, b_c[sb]] = 1.0
    # Entries are at most DENSE_ROWS, exact in float32.
    counts += np.rint(ma.T @ mb).astype(np.int64).ravel()


def _sparse_chunk(counts, a_r, a_c, b_c, a_start, b_start, b_per_row, pairs_per_row, start, stop, item_block) -> None:
    """Expand the links of baskets start..stop pairwise, a bounded number at a time."""
    row = start
    while row < stop:
        # Take baskets until the expanded pairs would pass SPARSE_PAIRS (at least one;
        # one basket has at most item_block ** 2 pairs).
        cum = np.cumsum(pairs_per_row[row:stop])
        end = row + max(1, int(np.searchsorted(cum, SPARSE_PAIRS, side="right")))
        sa = slice(a_start[row], a_start[end])
        ar, ac = a_r[sa], a_c[sa]
        rep = b_per_row[ar]
        total = int(rep.sum())
        if total:
            left = np.repeat(ac, rep)
            first = np.repeat(b_start[ar], rep)
            within = np.arange(total) - np.repeat(np.cumsum(rep) - rep, rep)
            right = b_c[first + within]
            counts += np.bincount(left * item_block + right, minlength=item_block * item_block)
        row = end


def numbered_co_occurrence(
    links: DataFrame, item_block: int = ITEM_BLOCK, links_per_group_block: int = LINKS_PER_GROUP_BLOCK
) -> DataFrame:
    """``_a``, ``_b`` and ``_n``, the baskets with both, for items ``_a < _b`` that share one.

    ``links`` holds each ``_basket`` and ``_item`` pair once, items as numbers without
    large gaps. It is read several times; pass a stored table.
    """
    large = materialize(links.groupBy("_basket").count().where(F.col("count") > item_block).select("_basket"))
    baskets = links.join(large, "_basket", "left_anti").groupBy("_basket").agg(F.array_sort(F.collect_list("_item")).alias("_items"))
    first = baskets.select("_items", F.posexplode("_items").alias("_at", "_a"))
    later = F.slice("_items", F.col("_at") + 2, F.size("_items"))
    counts = first.select("_a", F.explode(later).alias("_b")).withColumn("_n", F.lit(1).cast("long"))
    if not large.isEmpty():
        counts = counts.unionByName(_large_basket_counts(links.join(large, "_basket"), item_block, links_per_group_block))
    return counts.groupBy("_a", "_b").agg(F.sum("_n").alias("_n"))


def _large_basket_counts(links: DataFrame, block: int, links_per_group_block: int) -> DataFrame:
    """Counts per basket group, by blocks of the matrix product."""
    placed = materialize(
        links.select(
            "_basket", F.floor(F.col("_item") / block).cast("int").alias("_blk"), (F.col("_item") % block).cast("int").alias("_col")
        )
    )
    # One row per item block: the fullest block sets the number of basket groups.
    fullest = placed.groupBy("_blk").count().agg(F.max("count").alias("m")).first()["m"]
    groups = max(1, math.ceil(fullest / links_per_group_block))
    entries = placed.withColumn("_group", F.pmod(F.xxhash64("_basket"), F.lit(groups)))
    # Each link goes to the block pairs (lo, hi) of its block and another one of its basket.
    others = placed.select("_basket", F.col("_blk").alias("_other")).distinct()
    spread = entries.join(others, "_basket").select(
        "_group",
        "_basket",
        "_blk",
        "_col",
        F.least("_blk", "_other").alias("_lo"),
        F.greatest("_blk", "_other").alias("_hi"),
    )
    return spread.groupBy("_group", "_lo", "_hi").applyInPandas(lambda pdf: _block_counts(pdf, block), schema=_COUNTS_SCHEMA)


def co_occurrence_counts(
    links: DataFrame,
    basket_col: str,
    item_col: str,
    item_block: int = ITEM_BLOCK,
    links_per_group_block: int = LINKS_PER_GROUP_BLOCK,
    at_least: int = 1,
) -> DataFrame:
    """(item_a, item_b, n_common) for every item pair sharing ``at_least`` so many baskets,
    item_a < item_b.

    ``links`` holds (basket, item) rows; repeats and NULLs are dropped first.
    """
    distinct_links = materialize(
        links.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
        .select(F.col(basket_col).alias("_basket"), F.col(item_col).alias("_name"))
        .distinct()
    )
    index = dense_rank_global(distinct_links.select("_name").distinct(), [SortKey("_name", descending=False)], "_idx")
    index = materialize(index.select("_name", (F.col("_idx") - 1).cast("long").alias("_item")))
    numbered = materialize(distinct_links.join(index, "_name").select("_basket", "_item"))
    counts = numbered_co_occurrence(numbered, item_block, links_per_group_block).where(F.col("_n") >= at_least)
    a, b = (index.select(F.col("_item").alias(f"_{x}"), F.col("_name").alias(f"item_{x}")) for x in "ab")
    return counts.join(a, "_a").join(b, "_b").select("item_a", "item_b", F.col("_n").alias("n_common"))
