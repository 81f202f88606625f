"""The best new items for each basket, as a sparse matrix product by blocks.

With M the 0/1 matrix of baskets and items and S the similarity of items, the scores are
M S. A task multiplies one group of baskets with one block of S's columns and keeps only
the best of each basket. The best of all blocks are merged at the end.

Two things keep the work near the number of similarities that matter:

* An item that very many baskets hold is similar to nearly every item, so each of its
  baskets would get a score for everything. Baskets with the same such items get the same
  scores from them; these are summed and sorted once, and a basket looks only at the first.
* The items most similar to one item of a basket give a score that its best items reach at
  least. A block returns nothing below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINKS_PER_TASK = 4_000_000
SIMILARITIES_PER_TASK = 2_000_000
# Similarities that are looked up at once.
CELLS = 4_000_000
# Items in more baskets of a task than this, and than this share of them, count as widely held.
WIDE_BASKETS, WIDE_SHARE = 500, 0.002
# So many of an item's highest similarities are known to its baskets.
KNOWN = 64
DECIMALS = 9


def _ranges(first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """``first[i]``, ``first[i] + 1`` and so on, ``times[i]`` numbers for each i."""
    return np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)


def _best(links: pa.Table, similar: pa.Table, top: int) -> pa.Table:
    """``_basket``, ``_item`` and ``_score`` of the ``top`` best items of the block."""
    names, least = links["_basket"].to_numpy(), links["_least"].to_numpy()
    sizes = links["_size"].to_numpy()
    held = links["_items"].combine_chunks().flatten().to_numpy() if len(names) else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(names)), sizes)
    source, target, weight = (similar[c].to_numpy() for c in ("_from", "_item", "_similarity"))
    by_source = np.lexsort((target, source))
    source, weight = source[by_source], weight[by_source]
    columns, column = np.unique(target[by_source], return_inverse=True)
    found = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)]]
    if len(columns) and len(names):
        items, item, holders = np.unique(held, return_inverse=True, return_counts=True)
        wide = (holders > max(WIDE_BASKETS, WIDE_SHARE * len(names)))[item]
        first, last = np.searchsorted(source, held), np.searchsorted(source, held, "right")
        at = np.minimum(np.searchsorted(columns, held), len(columns) - 1)
        at = np.where(columns[at] == held, at, -1)  # the item's own column, if in this block
        order = np.lexsort((item, row))
        row, item, wide, first, last, at = (x[order] for x in (row, item, wide, first, last, at))
        sets: dict[bytes, list[int]] = {}
        widely_held, ends = item[wide], np.searchsorted(row[wide], np.arange(len(names) + 1))
        for basket, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            sets.setdefault(widely_held[a:b].tobytes(), []).append(basket)
        starts = np.searchsorted(row, np.arange(len(names) + 1))
        light = np.where(wide, 0, last - first)
        grown = np.concatenate(([0], np.cumsum(light)))
        for baskets in map(np.array, sets.values()):
            common = np.zeros(len(columns))
            for link in range(starts[baskets[0]], starts[baskets[0] + 1]):
                if wide[link]:
                    common[column[first[link] : last[link]]] += weight[first[link] : last[link]]
            leading = np.lexsort((np.arange(len(columns)), -common.round(DECIMALS)))
            leading = leading[: np.count_nonzero(common)]
            own = starts[baskets + 1] - starts[baskets]
            work = np.cumsum(grown[starts[baskets + 1]] - grown[starts[baskets]] + np.minimum(own + top, len(leading)))
            done = 0
            while done < len(baskets):
                stop = max(done + 1, int(np.searchsorted(work, (work[done - 1] if done else 0) + CELLS, "right")))
                some, n = baskets[done:stop], own[done:stop]
                done = stop
                link, of = _ranges(starts[some], n), np.repeat(np.arange(len(some)), n)
                entry = _ranges(first[link], light[link])
                ahead = np.minimum(n + top, len(leading))
                cell = np.concatenate((
                    np.repeat(of, light[link]) * len(columns) + column[entry],
                    np.repeat(np.arange(len(some)), ahead) * len(columns) + leading[_ranges(np.zeros(len(some), np.int64), ahead)],
                ))
                if not len(cell):
                    continue
                cells, place = np.unique(cell, return_inverse=True)
                scores = np.bincount(place[: len(entry)], weight[entry], len(cells))
                i, j = np.divmod(cells, len(columns))
                scores = (scores + common[j]).round(DECIMALS)
                known = np.sort((of * len(columns) + at[link])[at[link] >= 0])
                if len(known):
                    scores[known[np.minimum(np.searchsorted(known, cells), len(known) - 1)] == cells] = 0
                kept = (scores > 0) & (scores >= least[some][i] - 10.0**-DECIMALS)
                i, j, scores = i[kept], j[kept], scores[kept]
                ranked = np.lexsort((j, -scores, i))
                i, j, scores = i[ranked], j[ranked], scores[ranked]
                kept = np.arange(len(i)) - np.searchsorted(i, i) < top
                found.append([names[some[i[kept]]], columns[j[kept]], scores[kept]])
    return pa.table([np.concatenate(c) for c in zip(*found)], ["_basket", "_item", "_score"])


def _baskets(links: DataFrame, similar: DataFrame, top: int) -> DataFrame:
    """One row per basket: its ``_items``, their number, and ``_least``, a score that its
    ``top`` best new items reach (0 if not known).

    Of the items most similar to one in a basket of n, at most n are in the basket too, so
    ``top`` new ones are among the first ``top`` + n.
    """
    nearest = Window.partitionBy("_from").orderBy(F.desc("_similarity"))
    known = similar.withColumn("_place", F.row_number().over(nearest)).where(F.col("_place") <= KNOWN)
    known = known.groupBy(F.col("_from").alias("_item")).agg(F.sort_array(F.collect_list("_similarity"), asc=False).alias("_known"))
    sized = links.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("_basket")))
    reached = F.coalesce(F.get("_known", (F.col("_size") + (top - 1)).cast("int")), F.lit(0.0))
    return sized.join(known, "_item", "left").groupBy("_basket").agg(
        F.collect_list("_item").alias("_items"), F.count(F.lit(1)).alias("_size"), F.max(reached).alias("_least")
    )


def best_new_items(links: DataFrame, similar: DataFrame, top: int) -> DataFrame:
    """``_basket``, ``rank_position``, ``_item`` and ``_score`` of the ``top`` items that fit
    each basket best and are not in it.

    ``links`` holds each ``_basket`` and ``_item`` pair once, ``similar`` the ``_similarity``
    (above 0) of ``_from`` to ``_item``, both numbered. An item's score is the sum of its
    similarities to all items of the basket; equal scores go by item number.
    """
    groups = links.count() // LINKS_PER_TASK + 1
    blocks = similar.count() // SIMILARITIES_PER_TASK + 1
    rows = _baskets(links, similar, top).withColumn("_group", F.pmod(F.xxhash64("_basket"), F.lit(groups)))
    rows = rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    weights = similar.withColumn("_block", F.pmod(F.xxhash64("_item"), F.lit(blocks)))
    weights = weights.withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    keys = ["_group", "_block"]
    best = rows.groupBy(*keys).cogroup(weights.groupBy(*keys)).applyInArrow(lambda a, b: _best(a, b, top), "_basket long, _item long, _score double")
    order = Window.partitionBy("_basket").orderBy(F.desc("_score"), "_item")
    return best.withColumn("rank_position", F.row_number().over(order)).where(F.col("rank_position") <= top)
