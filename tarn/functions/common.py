"""Small column helpers: exact integer parsing, white-space trimming, UTC
calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around numbers and lines: space, tab, newline,
# carriage return, vertical tab and form feed.
_EDGE_SPACE = r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """The integer written in ``text`` after trimming white space, else NULL.

    Only an optional sign and decimal digits are accepted; values that do not
    fit the target type are NULL as well.
    """
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """The plain decimal number (digits with an optional fraction) written in
    ``text`` after trimming white space, as DOUBLE, else NULL."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def utc_wall_clock(ts: Column) -> Column:
    """Shift an instant so that calendar functions read its UTC fields,
    whatever the session time zone is."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall_clock(ts))


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall_clock(ts))
