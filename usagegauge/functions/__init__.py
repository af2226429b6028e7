"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from usagegauge.functions.numbers import (
    is_number_text, number_value, whole_number, finite_number, is_nan_text)
from usagegauge.functions.timestamps import parse_event_time, is_strict_timestamp
from usagegauge.functions.dates import (
    utc_date, utc_hour, day_of_week, week_start, minutes_between)

__all__ = [
    "is_number_text", "number_value", "whole_number", "finite_number", "is_nan_text",
    "parse_event_time", "is_strict_timestamp",
    "utc_date", "utc_hour", "day_of_week", "week_start", "minutes_between",
]
