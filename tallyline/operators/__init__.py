"""Joins, aggregates and rankings shared by the reports."""

from tallyline.operators.aggregates import (
    collect_pairs,
    count_by,
    exact_sum,
    items_per_order,
    measure_by_month_customer,
    nth_distinct_cutoff,
)
from tallyline.operators.joins import (
    anti_join,
    anti_join_distinct,
    attach_names,
    left_outer_join,
    pair_items_with_orders,
)
from tallyline.operators.ranking import rank_within, top_k, top_n_per_group

__all__ = [
    "anti_join",
    "anti_join_distinct",
    "attach_names",
    "collect_pairs",
    "count_by",
    "exact_sum",
    "items_per_order",
    "left_outer_join",
    "measure_by_month_customer",
    "nth_distinct_cutoff",
    "pair_items_with_orders",
    "rank_within",
    "top_k",
    "top_n_per_group",
]
