"""Column expressions that turn messy text into typed values.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, BooleanType, StringType, TimestampType, TimestampNTZType, DateType

from tabsight.functions.tokens import BOOLEAN_TOKENS, FALSE_TOKENS, MONTHS, TRUE_TOKENS

# Optionally signed decimal with at most one point and at least one digit, then an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_DAY_MONTH_YEAR = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"


def col_of(c: str | Column) -> Column:
    """A column from a name (quoted, so dots and spaces are allowed) or an expression."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")


def strip_ws(c: str | Column) -> Column:
    """Trim spaces, tabs and line breaks at both ends (Spark's ``trim`` keeps tabs by default)."""
    return F.btrim(col_of(c).cast("string"), F.lit(" \t\n\x0b\f\r"))


def null_nan(c: str | Column) -> Column:
    """NaN becomes NULL, so that missing values have one representation."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def as_double(c: str | Column, dtype: DataType | None = None) -> Column:
    """Numeric column as double with NaN as NULL; booleans as 0/1."""
    e = col_of(c)
    if isinstance(dtype, BooleanType):
        return e.cast("double")
    return null_nan(e.cast("double"))


def parse_number(c: str | Column) -> Column:
    """Plain decimal numbers (after trimming) as double, anything else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def is_boolean_token(c: str | Column) -> Column:
    """True when the trimmed, upper-cased text is a yes/no token."""
    return F.upper(strip_ws(c)).isin(*BOOLEAN_TOKENS)


def yes_no(c: str | Column) -> Column:
    """Yes/no text as 1.0 / 0.0, other values NULL."""
    u = F.upper(strip_ws(c))
    return F.when(u.isin(*TRUE_TOKENS), F.lit(1.0)).when(u.isin(*FALSE_TOKENS), F.lit(0.0))


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).cast("int")


def _digits(s: Column, start: int, length: int) -> Column:
    return F.substring(s, start, length).try_cast("int")


def parse_timestamp(c: str | Column) -> Column:
    """Parse text dates in the accepted layouts into ``timestamp_ntz``.

    Layouts: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS``, ``MM/DD/YYYY`` and
    ``D Mon YYYY`` (English month, any case).  The value must be a real calendar
    date and time; no time zone is applied and a date alone means midnight.
    """
    s = strip_ws(c)
    months = F.array(*[F.lit(m) for m in MONTHS])
    zero = F.lit(0)
    # ISO layouts have their digits at fixed places, which are cheaper to cut out than to match again.
    day = [_digits(s, 1, 4), _digits(s, 6, 2), _digits(s, 9, 2)]
    iso_date = F.try_make_timestamp_ntz(*day, zero, zero, zero)
    iso_dt = F.try_make_timestamp_ntz(*day, _digits(s, 12, 2), _digits(s, 15, 2), _digits(s, 18, 2))
    us = F.try_make_timestamp_ntz(
        _group(s, _US_DATE, 3), _group(s, _US_DATE, 1), _group(s, _US_DATE, 2), zero, zero, zero)
    month_no = F.array_position(months, F.lower(F.regexp_extract(s, _DAY_MONTH_YEAR, 2))).cast("int")
    dmy = F.try_make_timestamp_ntz(
        _group(s, _DAY_MONTH_YEAR, 3), month_no, _group(s, _DAY_MONTH_YEAR, 1), zero, zero, zero)
    return (
        F.when(s.rlike(_ISO_DATE), iso_date)
        .when(s.rlike(_ISO_DATETIME), iso_dt)
        .when(s.rlike(_US_DATE), us)
        .when(s.rlike(_DAY_MONTH_YEAR) & (month_no > 0), dmy)
    )


def kind_of(dtype: DataType) -> str:
    """Physical kind of a column type: numeric, boolean, string, datetime or other."""
    if isinstance(dtype, BooleanType):
        return "boolean"
    if isinstance(dtype, (NumericType, DecimalType)):
        return "numeric"
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return "datetime"
    return "other"
