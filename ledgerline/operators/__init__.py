"""DataFrame-to-DataFrame operators: dedup, ranking, reshaping, unions, set ops."""

from ledgerline.operators.asof import attach_latest
from ledgerline.operators.ranking import (
    attach_single_value,
    column_values,
    deduplicate,
    keep_greatest,
    rank_columns,
    single_value,
    top_k_per_group,
)
from ledgerline.operators.reshape import (
    blank_strings_to_null,
    date_spine,
    filtered_columns,
    generate_series,
    group_by_position,
    intervals_between,
    pivot,
    select_all_except,
    union_relations,
    unpivot,
)
from ledgerline.operators.setops import tagged_difference

__all__ = [
    "attach_latest", "attach_single_value",
    "single_value", "column_values", "deduplicate", "keep_greatest", "rank_columns", "top_k_per_group",
    "blank_strings_to_null", "date_spine", "filtered_columns", "generate_series",
    "group_by_position", "intervals_between", "pivot", "select_all_except", "union_relations",
    "unpivot", "tagged_difference",
]
