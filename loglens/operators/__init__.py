"""Reusable DataFrame operators: counting, ranking, positions and range joins."""

from loglens.operators.aggregates import count_by
from loglens.operators.joins import keep_keys
from loglens.operators.ranking import nest_ranked, top_k_clustered, top_k_per_group, top_n, with_global_position
from loglens.operators.sql import query

__all__ = [
    "count_by",
    "keep_keys",
    "nest_ranked",
    "query",
    "top_k_clustered",
    "top_k_per_group",
    "top_n",
    "with_global_position",
]
