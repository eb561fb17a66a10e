"""Table-level operators: DataFrame in, DataFrame out."""

from sprocket.operators.checks import (
    distinct_classes,
    key_violations,
    leading_spaces,
    mapping_preview,
)
from sprocket.operators.dedup import latest_per_key
from sprocket.operators.sketches import distinct_estimate
from sprocket.operators.joins import broadcast_if_small, fold_left_join, hot_keys, join_known_keys, lookup_join
from sprocket.operators.numbering import surrogate_key
from sprocket.operators.windows import validity_ranges

__all__ = [
    "broadcast_if_small",
    "distinct_estimate",
    "hot_keys",
    "join_known_keys",
    "lookup_join",
    "distinct_classes",
    "fold_left_join",
    "key_violations",
    "latest_per_key",
    "leading_spaces",
    "mapping_preview",
    "surrogate_key",
    "validity_ranges",
]
