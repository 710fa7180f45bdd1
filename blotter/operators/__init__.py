"""Generic table operators.  They take column names and know nothing of incidents."""

from blotter.operators.ordering import attach_keys, dense_ids, first_per_key, first_seen
from blotter.operators.ranking import keep_top_k, top_k, top_n_per_group, top_values
from blotter.operators.matrix import complete_matrix

__all__ = [
    "attach_keys", "dense_ids", "first_per_key", "first_seen",
    "keep_top_k", "top_k", "top_n_per_group", "top_values", "complete_matrix",
]
