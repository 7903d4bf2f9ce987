"""Reusable DataFrame operators: relational building blocks and ordering rules."""

from vendorwatch.operators.chains import chain_heads, connected_components
from vendorwatch.operators.ordering import (
    EXEMPT,
    OFFLINE,
    ONLINE,
    keep_first,
    largest_first,
    month_chunk,
    next_sums_within,
    positions_within,
    recency_order,
    recency_sort_key,
    running_sums_within,
    smallest_first,
    top_n,
    winners,
)
from vendorwatch.operators.relational import (
    anti_join,
    distinct_rows,
    filter_in_list,
    filter_incremental,
    filter_lookback,
    flag_membership,
    join_lookup,
    join_null_safe,
    profile_columns,
    union_by_name,
)

__all__ = [
    "EXEMPT",
    "OFFLINE",
    "ONLINE",
    "anti_join",
    "chain_heads",
    "connected_components",
    "distinct_rows",
    "filter_in_list",
    "filter_incremental",
    "filter_lookback",
    "flag_membership",
    "join_lookup",
    "join_null_safe",
    "keep_first",
    "largest_first",
    "month_chunk",
    "next_sums_within",
    "positions_within",
    "profile_columns",
    "recency_order",
    "recency_sort_key",
    "running_sums_within",
    "smallest_first",
    "top_n",
    "union_by_name",
    "winners",
]
