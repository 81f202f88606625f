"""Group totals attached to detail rows without a partitioned window.

``sum(x) over (partition by g)`` sends each group to one task, and a few large
groups (categories, countries) then dominate. Aggregating per group (partial
aggregation before the shuffle) and joining the totals back is the same result;
the join is null-safe so a NULL group keeps its own total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_total(df: DataFrame, group_cols: str | Sequence[str], value: Column, total_col: str) -> DataFrame:
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    totals = df.groupBy(*groups).agg(F.sum(value).alias(total_col))
    t = totals.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], total_col)
    cond = [df[g].eqNullSafe(t[f"_g{i}"]) for i, g in enumerate(groups)]
    return df.join(t, cond, "left").drop(*[f"_g{i}" for i in range(len(groups))])
