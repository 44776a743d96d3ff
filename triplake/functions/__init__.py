"""Column expressions shared by the operators."""

from triplake.functions.columns import (
    date_of,
    hour_start,
    list_sum,
    month_start,
    period_from_source_file,
)

__all__ = [
    "date_of",
    "hour_start",
    "list_sum",
    "month_start",
    "period_from_source_file",
]
