"""Column expressions: everything here returns a ``Column`` and stays JVM-side."""

from harrow.functions.scalar import (
    after_last,
    cast_numeric,
    coalesce_value,
    nan_to_null,
    nth_token,
    part_from_right,
    percent_of,
    prefix_through,
    recode_yes_no,
    split_after_first,
    split_before_first,
    standardize_date,
    strict_cast,
    to_calendar_date,
    trimmed_bigint,
)
from harrow.functions.urls import page_parameter, path_segment_after

__all__ = [
    "after_last",
    "cast_numeric",
    "coalesce_value",
    "nan_to_null",
    "nth_token",
    "page_parameter",
    "part_from_right",
    "path_segment_after",
    "percent_of",
    "prefix_through",
    "recode_yes_no",
    "split_after_first",
    "split_before_first",
    "standardize_date",
    "strict_cast",
    "to_calendar_date",
    "trimmed_bigint",
]
