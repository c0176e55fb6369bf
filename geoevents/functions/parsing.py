"""Parse raw coordinate and date strings. Invalid input returns null instead of raising an error."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    regexp_replace,
    substring,
    when,
    year,
)

FIRST_YEAR = 1000
LAST_YEAR = 2100
COORDINATE_LIMIT = 1e6

# Sentinel values in the raw table for a coordinate with a missing JSON key or a null value.
ABSENT_COORDINATE = ""
NULL_COORDINATE = "None"

_PADDING_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Lenient date formats, each paired with the regex replacement that normalizes it to year-month-day.
_LENIENT_DATE_PATTERNS = (
    (r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2})?", "$1"),
    (r"([0-9]{4})", "$1-01-01"),
    (r"([0-9]{4}-[0-9]{2})", "$1-01"),
    (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$1-$2"),
)


@cache
def decimal_number(column: str) -> Column:
    """Parse a plain decimal string as a double.

    A cast alone would also accept literals such as ``nan``, suffixes as in ``1.5d``, hexadecimal, and
    control characters as padding. Strings that cannot be any of these skip the slower regex check.
    """
    text = col(column)
    is_plain = (
        (text > "!")
        & substring(text, -1, 1).between("0", "9")
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return when(is_plain | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


@cache
def usable_coordinate(column: str) -> Column:
    """Return a :func:`decimal_number` value, or null if too large for the grid. Adding zero normalizes -0 to 0."""
    return when(F.abs(column) < COORDINATE_LIMIT, col(column) + 0.0)


def coordinate_value_sql(column: str) -> str:
    """Return SQL that parses a raw string into a :func:`usable_coordinate`, for keys stored with a table."""
    cast_sql = f"try_cast({column} as double)"
    return f"if({column} rlike r'{_NUMBER_PATTERN}' and abs({cast_sql}) < {COORDINATE_LIMIT}D, {cast_sql} + 0D, null)"


def is_missing_coordinate(column: str) -> Column:
    """Check whether the coordinate is missing from the source, as opposed to present but invalid."""
    return isnull(column) | col(column).isin(ABSENT_COORDINATE, NULL_COORDINATE)


def has_text(column: str) -> Column:
    """Check whether the string is neither null nor empty."""
    return isnotnull(column) & (col(column) != "")


@cache
def valid_date(column: str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string. Return null if the date is invalid or its year is out of range."""
    text = col(column)
    return when(
        _year_in_range(text) & text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")
    )


def date_status(column: str, parsed_date: Column) -> Column:
    """Return ``ok``, or the reason why ``parsed_date``, the result of :func:`valid_date`, is null."""
    text = col(column)
    return (
        when(parsed_date.isNotNull(), "ok")
        .when(~has_text(column), "missing")
        .when(~text.rlike(_ISO_DATE_PATTERN), "bad_shape")
        .when(~_year_in_range(text), "out_of_range")
        .otherwise("impossible")
    )


def parse_year_lenient(column: str) -> Column:
    """Extract the year from a padded date, timestamp, year, year-month or ``M/D/YYYY``, if the date is valid."""
    text = col(column)
    patterns = [
        (rf"\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z", replacement)
        for pattern, replacement in _LENIENT_DATE_PATTERNS
    ]
    date_text = coalesce(
        *(
            when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
            for pattern, replacement in patterns
        )
    )
    return when(_year_in_range(date_text), year(date_text.try_cast("date")))


def _year_in_range(text: Column) -> Column:
    """Range-check a string that starts with a four-digit year. String comparison is cheaper than parsing."""
    return (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
