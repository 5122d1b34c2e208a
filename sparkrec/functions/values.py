"""Column expressions for reading dirty landed values.

Landed files keep every value as text. These expressions decide what counts as
missing, parse numbers and event times leniently (a bad value becomes NULL, it
never fails the job) and round the way the catalog scores are defined. They are
plain Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType, TimestampType

# Text that a CSV reader treats as a missing cell.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "null", "None"]

# A decimal literal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Accepted event-time layouts: 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SS' and 'YYYY-MM-DD'.
EVENT_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: str | Column) -> Column:
    """True for NULL or one of the CSV missing tokens (exact match, no trimming)."""
    c = col_of(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def missing_as_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def parse_number(c: str | Column) -> Column:
    """Double from a trimmed decimal literal; anything else (NaN, '12,99', 'abc') is NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(c: str | Column) -> Column:
    t = F.trim(col_of(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_event_time(c: str | Column) -> Column:
    """timestamp_ntz from one of the three accepted layouts, judged per row.

    The value must name a real calendar time, so '2026-02-30 10:00:00' is
    NULL; the layout check comes first, so the parser never sees other text.
    """
    c = col_of(c)
    with_time = F.try_to_timestamp(F.regexp_replace(c, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss"))
    date_only = F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))
    parsed = F.when(F.length(c) == 10, date_only).otherwise(with_time)
    return F.when(c.rlike(EVENT_TIME_PATTERN), parsed).cast("timestamp_ntz")


def number_from(dtype: DataType, c: str | Column) -> Column:
    """Parse a column as a double whatever its stored type; NaN counts as missing."""
    c = col_of(c)
    if isinstance(dtype, NumericType):
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    if isinstance(dtype, StringType):
        return parse_number(c)
    return parse_number(c.cast("string"))


def event_time_from(dtype: DataType, c: str | Column) -> Column:
    c = col_of(c)
    if isinstance(dtype, TimestampNTZType):
        return c
    if isinstance(dtype, TimestampType):
        return c.cast("timestamp_ntz")
    return parse_event_time(c.cast("string"))


def integer_from(dtype: DataType, c: str | Column) -> Column:
    c = col_of(c)
    if isinstance(dtype, NumericType):
        return c.cast("int")
    return parse_integer(c.cast("string"))


def round2_half_even(x: Column) -> Column:
    """Two decimals by rounding x*100 to the nearest integer, halves to even (1.015 -> 1.01)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def valid_rating(r: str | Column, low: float = 1.0, high: float = 5.0) -> Column:
    r = col_of(r)
    return F.coalesce(r.between(low, high), F.lit(False))
