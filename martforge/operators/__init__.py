"""Generic relational operators: distributed surrogate keys and skew-safe lookup joins."""

from martforge.operators.joins import DEFAULT_POLICY, PLAN_ONLY, JoinPolicy, hot_keys, lookup_join, salted_join
from martforge.operators.surrogate_keys import dense_keys, distinct_keys, number_keys

__all__ = [
    "DEFAULT_POLICY",
    "PLAN_ONLY",
    "JoinPolicy",
    "dense_keys",
    "distinct_keys",
    "hot_keys",
    "lookup_join",
    "number_keys",
    "salted_join",
]
