"""Typed views of raw records. Jobs chain only the views they need, avoiding unnecessary reads and parsing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from geoevents.functions.categories import category_group
from geoevents.functions.grid import cell_of, is_valid_location
from geoevents.functions.parsing import decimal_number, usable_coordinate, valid_date
from geoevents.functions.sphere import point_in_space
from geoevents.operators.projection import with_columns_once

LOCATION_COLUMNS = ("latitude", "longitude")

# The natural key of an event once its coordinates are parsed. It excludes the description.
IDENTITY_COLUMNS = ("category", "latitude", "longitude", "name", "date")


def with_coordinates(records: DataFrame) -> DataFrame:
    """Replace each coordinate string with its numeric value, or null if it is unusable."""
    parsed = with_columns_once(
        records, **{name: decimal_number(name) for name in LOCATION_COLUMNS}
    )
    return parsed.withColumns(
        {name: usable_coordinate(name) for name in LOCATION_COLUMNS}
    )


def with_coordinate_values(records: DataFrame) -> DataFrame:
    """Add parsed ``latitude_value`` and ``longitude_value`` columns, keeping the raw strings."""
    parsed_cols = {f"{name}_value": decimal_number(name) for name in LOCATION_COLUMNS}
    return with_columns_once(records, **parsed_cols).withColumns(
        {name: usable_coordinate(name) for name in parsed_cols}
    )


def has_coordinates() -> Column:
    """Return a predicate that checks that both parsed coordinates are non-null."""
    return expr("latitude is not null and longitude is not null")


def filter_valid_coordinates(records: DataFrame) -> DataFrame:
    """Parse the coordinates and keep records where both are usable."""
    return with_coordinates(records).filter(has_coordinates())


def on_globe(records: DataFrame) -> DataFrame:
    """Parse the coordinates and keep records within the valid latitude and longitude ranges."""
    return with_coordinates(records).filter(
        is_valid_location(col("latitude"), col("longitude"))
    )


def assign_cells(records: DataFrame) -> DataFrame:
    """Keep records with usable coordinates and add the row and column of their grid cell."""
    return filter_valid_coordinates(records).withColumns(cell_of())


def assign_cells_on_globe(records: DataFrame) -> DataFrame:
    """Like :func:`assign_cells`, but also drop records with out-of-range coordinates."""
    return on_globe(records).withColumns(cell_of())


def build_location_probes(typed_records: DataFrame) -> DataFrame:
    """Build one probe per distinct location, so that all typed records at that location share one search."""
    return (
        typed_records.select(*LOCATION_COLUMNS)
        .distinct()
        .withColumn("origin", point_in_space())
    )


def with_event_date(records: DataFrame) -> DataFrame:
    """Add ``event_date``, which is null if the date string is invalid."""
    return with_columns_once(records, event_date=valid_date("date"))


def filter_valid_dates(records: DataFrame) -> DataFrame:
    """Keep records with a valid date, parsed as ``event_date``."""
    return with_event_date(records.filter("date is not null")).filter(
        "event_date is not null"
    )


def filter_year_range(records: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Keep records with a valid date in the inclusive year range. Filtering the raw string allows predicate pushdown."""
    return filter_valid_dates(
        records.filter(
            (col("date") >= f"{first_year:04d}")
            & (col("date") < f"{last_year + 1:04d}")
        )
    )


def categorise_records(
    records: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Keep records with a category (one of ``categories``, if given) and add ``category_name`` and ``category_group``."""
    category = col("category")
    filtered = records.filter(
        category.isNotNull() if categories is None else category.isin(*categories)
    )
    return filtered.withColumns(
        {"category_name": category, "category_group": category_group()}
    )


def deduplicate_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered messages. Only ``message_id`` and ``columns`` are shuffled."""
    projected = feed.select("message_id", *columns)
    # Redeliveries are identical. Streaming keeps only the ID in state; in batch, hashing whole rows is faster.
    return (
        projected.dropDuplicates(["message_id"])
        if feed.isStreaming
        else projected.distinct()
    )
