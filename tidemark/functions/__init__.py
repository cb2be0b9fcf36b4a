"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from tidemark.functions.business import (
    age_group, age_in_years, customer_segment, floor_zero, plan_tier, tier_segment,
    utilization_pct,
)
from tidemark.functions.keys import md5_hex, surrogate_key
from tidemark.functions.text import capitalize_first, initcap_words, trim_spaces
from tidemark.functions.times import moment

__all__ = [
    "age_group", "age_in_years", "capitalize_first", "customer_segment", "floor_zero",
    "initcap_words", "md5_hex", "moment", "plan_tier", "surrogate_key",
    "tier_segment", "trim_spaces", "utilization_pct",
]
