"""Tolerant parsing of text fields into typed columns.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. The grammars are strict on purpose: text that a person would
not read as the value (``'nan'``, ``'1_000'``, ``'3.0'`` as a count, a bare
year as a timestamp) becomes NULL instead of a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed decimal with optional fraction and exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optionally signed run of digits, white space around allowed.
INTEGER_RE = r"^(?U)\s*[+-]?[0-9]+\s*$"
# Leading or trailing white space, any Unicode white space character.
EDGE_SPACE_RE = r"(?U)^\s+|\s+$"
# Creation times: yyyy-MM-dd, optionally 'T' or ' ' and HH:mm:ss with an
# optional fraction (digits past nanoseconds are dropped), then optionally Z,
# +HH:MM or +HHMM (either sign).
CREATED_TIME_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:(\.[0-9]{1,9})[0-9]*)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)
# Reads the rewritten creation time; time, fraction and zone are optional.
CANONICAL_CREATED_FORMAT = "yyyy-MM-dd'T'[HH:mm:ss][.SSSSSSSSS][XXX][XX]"


def trim_space(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (Spark's ``trim`` strips only spaces)."""
    return F.regexp_replace(col, EDGE_SPACE_RE, "")


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, ``''`` or all-white-space text; otherwise the trimmed text."""
    trimmed = trim_space(col)
    return F.when(trimmed != "", trimmed)


def parse_decimal(col: Column, precision: int = 18, scale: int = 4) -> Column:
    """Number text to a decimal rounded half-up to ``scale`` places; NULL if not a number."""
    s = trim_space(col)
    return F.when(s.rlike(NUMBER_RE), s.try_cast(f"decimal({precision},{scale})"))


def parse_double(col: Column) -> Column:
    """Number text to a double; NULL if not a number (no NaN, infinity or underscores)."""
    s = trim_space(col)
    return F.when(s.rlike(NUMBER_RE), s.try_cast("double"))


def parse_count(col: Column) -> Column:
    """Integer text (optionally signed digits) to a bigint; NULL otherwise (``'3.0'`` included)."""
    return F.when(col.rlike(INTEGER_RE), trim_space(col).try_cast("bigint"))


def parse_day(col: Column) -> Column:
    """First ten characters as year-month-day with 1- or 2-digit month and day.

    NULL if that is not a real calendar date (``'2025-02-30'``, ``''``).
    """
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-M-d")


def parse_created_time(col: Column) -> Column:
    """Parse an ad creation time to a UTC timestamp, NULL unless it fits the grammar.

    One regex pass rewrites a valid value to ``date'T'time fraction zone``
    (absent parts empty) and one parse with optional sections reads it; the
    offset, when present, is applied, and a value without one is UTC. Text
    that fails the grammar never reaches the parser.
    """
    canonical = F.regexp_replace(col, CREATED_TIME_RE, "$1T$2$3$4")
    return F.when(col.rlike(CREATED_TIME_RE), F.try_to_timestamp(canonical, F.lit(CANONICAL_CREATED_FORMAT)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC (the session zone)."""
    return F.to_date(ts)
