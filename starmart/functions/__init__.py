"""Column expressions shared by the jobs: dates in UTC, rounding, names and ages, tuples."""

from starmart.functions.dates import (
    iso_weekday, month_start, month_start_ts, parse_utc_timestamp, utc_date, utc_hour,
)
from starmart.functions.numeric import growth_pct, money, pct, round2, safe_ratio
from starmart.functions.people import age_from, age_group, first_name, last_name, normalized_name
from starmart.functions.tuples import all_present, any_null, null_safe_match

__all__ = [
    "iso_weekday", "month_start", "month_start_ts", "parse_utc_timestamp", "utc_date", "utc_hour",
    "growth_pct", "money", "pct", "round2", "safe_ratio",
    "age_from", "age_group", "first_name", "last_name", "normalized_name",
    "all_present", "any_null", "null_safe_match",
]
