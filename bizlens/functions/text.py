"""Column expressions that clean text exported by operational systems.

All helpers return Spark ``Column`` expressions, so they run inside whole-stage code generation
and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a source system writes where it means "no value".
MISSING_MARKERS = ("", "null")

# Literal shapes accepted when text is read as a typed value.
WHOLE_NUMBER_RE = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def is_missing(c: Column) -> Column:
    """True when ``c`` is NULL, empty or 'null' (any case), ignoring surrounding white space."""
    return c.isNull() | F.lower(F.trim(c, F.lit(" \t\n\r\f\v"))).isin(*MISSING_MARKERS)


def null_if_missing(c: Column) -> Column:
    """``c`` unchanged, or NULL where it only marks a missing value."""
    return F.when(~is_missing(c), c)


def normalized_type(c: Column) -> Column:
    """A category label trimmed and lower-cased, so ' Deposit' and 'deposit' agree."""
    return F.lower(F.trim(c))


def parse_id_list(c: Column) -> Column:
    """A comma-separated id list as ``array<int>`` in written order, repeats kept.

    Missing text gives an empty array; pieces that are not whole numbers are dropped. The text
    is split at commas with their surrounding spaces, each piece is read as an integer
    (``try_cast`` leaves NULL where it cannot be) and the NULLs are removed, all without
    per-element lambdas.
    """
    ids = F.split(F.trim(c), " *, *").try_cast("array<int>")
    return F.when(is_missing(c), F.array().cast("array<int>")).otherwise(F.array_compact(ids))


def list_length(c: Column) -> Column:
    """Number of comma-separated pieces in a list column; 0 when the list is missing."""
    return F.when(is_missing(c), F.lit(0)).otherwise(F.size(F.split(c, ",")))


def strip_units(c: Column) -> Column:
    """Text with letters and spaces removed, e.g. '14.8 km' -> '14.8'; NULL when nothing is left."""
    digits = F.regexp_replace(c, "[A-Za-z ]", "")
    return F.when(digits != "", digits)


def number_from_text(c: Column, type_name: str) -> Column:
    """The number left after removing letters and spaces, read as ``type_name``; NULL if none."""
    return strip_units(c).try_cast(type_name)


def timestamp_from_text(c: Column) -> Column:
    """Text written as 'yyyy-MM-dd HH:mm:ss' (spaces around allowed) as a zoneless timestamp.

    Missing or malformed values and impossible dates give NULL.
    """
    t = F.trim(c)
    return F.when(t.rlike(TIMESTAMP_RE), t.try_cast("timestamp_ntz"))
