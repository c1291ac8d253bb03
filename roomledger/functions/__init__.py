"""Column expressions built from Spark's built-in functions only, so they stay in generated code."""

from roomledger.functions.dates import age_years, date_before_t
from roomledger.functions.numbers import exact_mean_2dp, whole_to_2dp

__all__ = ["age_years", "date_before_t", "exact_mean_2dp", "whole_to_2dp"]
