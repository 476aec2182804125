"""Column expressions shared by the jobs."""

from tsreduce.functions.columns import (
    nan_to_null,
    round_half_away,
    round_half_even,
    time_only,
    utc_date,
    utc_day,
    utc_hour,
    utc_month,
    utc_year,
)
