"""Column expressions shared by the analyses."""

from bizlens.functions.dates import (
    OPEN_END,
    date_lit,
    month_index,
    month_start,
    months_between_whole,
    padded_weekday,
    seconds_between,
    year_month,
)
from bizlens.functions.numeric import round_ratio, share_pct, trunc_div
from bizlens.functions.text import (
    is_missing,
    list_length,
    normalized_type,
    null_if_missing,
    number_from_text,
    parse_id_list,
    strip_units,
    timestamp_from_text,
)

__all__ = [
    "OPEN_END",
    "date_lit",
    "is_missing",
    "list_length",
    "month_index",
    "month_start",
    "months_between_whole",
    "normalized_type",
    "null_if_missing",
    "number_from_text",
    "padded_weekday",
    "parse_id_list",
    "round_ratio",
    "seconds_between",
    "share_pct",
    "strip_units",
    "timestamp_from_text",
    "trunc_div",
    "year_month",
]
