"""Relational operators the plans share: global ranks, top-N, dedup, group totals."""

from petstar.operators.dedup import one_row_per_key
from petstar.operators.ranking import SortKey, dense_rank_global, top_n_with_dense_rank
from petstar.operators.totals import attach_group_total

__all__ = [
    "one_row_per_key",
    "SortKey",
    "dense_rank_global",
    "top_n_with_dense_rank",
    "attach_group_total",
]
