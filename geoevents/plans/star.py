"""Star schema: an event fact table with category, location and date dimensions.

Surrogate keys are hashes of the natural keys, so the fact table needs no dimension lookups. It
is built in a single pass over the records, and the large text columns are never shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    day,
    dayofweek,
    isnotnull,
    month,
    quarter,
    when,
    year,
)

from geoevents.functions.categories import category_group, source_authority
from geoevents.functions.grid import cell_label, cell_of
from geoevents.functions.keys import category_key, date_key, event_key, location_key
from geoevents.functions.periods import season
from geoevents.operators.joins import join_lookup_salted
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    filter_valid_dates,
    has_coordinates,
    filter_valid_coordinates,
    with_coordinates,
    with_event_date,
)

Tables = Mapping[str, DataFrame]

DIMENSION_KEYS = {
    "dim_category": "category_id",
    "dim_location": "location_id",
    "dim_date": "date_id",
}


def dim_category(records: DataFrame) -> DataFrame:
    """Build the category dimension: one row per distinct category, including null, with its group and authority."""
    category = col("category")
    return (
        records.select(category)
        .distinct()
        .select(
            category_key().alias("category_id"),
            category.alias("category_name"),
            category_group().alias("category_group"),
            source_authority().alias("source_authority"),
        )
    )


def dim_location(records: DataFrame) -> DataFrame:
    """Build the location dimension: one row per distinct coordinate pair, with its grid cell label."""
    locations = (
        filter_valid_coordinates(records)
        .select(*LOCATION_COLUMNS)
        .distinct()
        .withColumns(cell_of())
    )
    return locations.select(
        location_key().alias("location_id"),
        *LOCATION_COLUMNS,
        cell_label().alias("geo_hash"),
    )


def dim_date(records: DataFrame) -> DataFrame:
    """Build the date dimension: one row per distinct valid date. ``day_of_week`` starts at 0 for Sunday."""
    event_date = col("event_date")
    # Each valid date has exactly one string representation, so it is safe to deduplicate before parsing.
    return filter_valid_dates(records.select("date").distinct()).select(
        date_key().alias("date_id"),
        event_date.alias("full_date"),
        year(event_date).alias("year"),
        month(event_date).alias("month"),
        day(event_date).alias("day"),
        quarter(event_date).alias("quarter"),
        (dayofweek(event_date) - 1).alias("day_of_week"),
        season(month(event_date)).alias("season"),
    )


def count_by_category_and_date(records: DataFrame) -> DataFrame:
    """Compute ``event_count`` per ``category`` and ``date``. Invalid dates become null to keep cardinality low."""
    date = when(isnotnull("event_date"), col("date")).alias("date")
    return (
        with_event_date(records)
        .groupBy("category", date)
        .agg(count("*").alias("event_count"))
    )


def dimensions(
    records: DataFrame, daily_counts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the three dimensions, keyed by table name.

    Given the stored output of :func:`count_by_category_and_date`, only the location dimension scans the records.
    """
    daily_counts = records if daily_counts is None else daily_counts
    return {
        "dim_category": dim_category(daily_counts),
        "dim_location": dim_location(records),
        "dim_date": dim_date(daily_counts),
    }


def fct_events(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the fact table: one row per record, with any ``passthrough_columns`` first.

    A foreign key is null when the record has no valid value for that dimension.
    """
    return with_event_date(with_coordinates(records)).select(
        *passthrough_columns,
        event_key().alias("event_id"),
        when(isnotnull("category"), category_key()).alias("category_id"),
        when(has_coordinates(), location_key()).alias("location_id"),
        when(isnotnull("event_date"), date_key()).alias("date_id"),
        col("name").alias("event_name"),
        col("description").alias("event_description"),
    )


def join_dimensions(facts: DataFrame, star: Tables) -> DataFrame:
    """Left join stored facts to all three dimensions. Dimension columns are null where the foreign key is null.

    The date dimension has at most 402,132 rows and is broadcast. The other two grow with the data, so Spark picks the
    join strategy from their stored size. The location join is salted because a geocoder's fallback point is a hot key.
    """
    return (
        join_lookup_salted(facts, star["dim_location"], "location_id")
        .join(star["dim_category"], "category_id", "left")
        .join(broadcast(star["dim_date"]), "date_id", "left")
    )
