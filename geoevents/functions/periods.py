"""Column expressions for seasons and for truncating timestamps to UTC hours and days."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

# In display order. Winter is December to February in both hemispheres.
SEASONS = ("winter", "spring", "summer", "autumn")

# The year range with enough source coverage for frequencies and time series.
FIRST_COVERED_YEAR = 1950
LAST_COVERED_YEAR = 2025

_HOUR_SECONDS = 3600
_DAY_SECONDS = 86400


def season(month: Column) -> Column:
    """Map a month number (1 to 12) to its season."""
    return lit(list(SEASONS))[(month % 12 / 3).cast("int")]


def season_order(season_name: Column) -> Column:
    """Return the 1-based position of a season in :data:`SEASONS`."""
    return array_position(lit(list(SEASONS)), season_name).cast("int")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )
