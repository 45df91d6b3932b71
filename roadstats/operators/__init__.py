"""Reusable DataFrame operators the analyses are built from."""

from roadstats.operators.aggregate import (
    count_distinct_keys,
    deal_by_key,
    distinct_keys,
    group_count,
    label_rollup,
    latest_versions,
)
from roadstats.operators.joins import keys_on_both_sides, rows_with_top_values, top_values
from roadstats.operators.lineage import cut_lineage
from roadstats.operators.pairs import keyed_weights, pair_totals, spread_pair_totals
from roadstats.operators.ranking import (
    arg_max,
    dense_rank_band,
    number_rows,
    top_k,
    top_per_group_with_ties,
)

__all__ = [
    "arg_max",
    "count_distinct_keys",
    "cut_lineage",
    "deal_by_key",
    "dense_rank_band",
    "distinct_keys",
    "group_count",
    "keyed_weights",
    "keys_on_both_sides",
    "label_rollup",
    "latest_versions",
    "number_rows",
    "pair_totals",
    "rows_with_top_values",
    "spread_pair_totals",
    "top_k",
    "top_per_group_with_ties",
    "top_values",
]
