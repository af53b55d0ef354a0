"""Column expressions for raw sensor text: cleaning, numbers, times, keys and display text."""

from airq.functions.text import (
    calendar_day,
    clean_text,
    compact_time_text,
    day_text,
    finite_or_null,
    grouped_count_text,
    header_word,
    hour_text,
    lenient_double,
    parse_event_ts,
    row_key,
    sanitize_key,
    trim_space,
    two_decimals_or_na,
    wallclock_text,
)

__all__ = [
    "calendar_day",
    "clean_text",
    "compact_time_text",
    "day_text",
    "finite_or_null",
    "grouped_count_text",
    "header_word",
    "hour_text",
    "lenient_double",
    "parse_event_ts",
    "row_key",
    "sanitize_key",
    "trim_space",
    "two_decimals_or_na",
    "wallclock_text",
]
