"""Profile raw records for data quality issues that the warehouse would silently accept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    when,
)

from geoevents.functions.categories import KNOWN_CATEGORIES
from geoevents.functions.grid import CELL, is_valid_location
from geoevents.functions.keys import text_digest
from geoevents.functions.parsing import has_text, parse_year_lenient
from geoevents.functions.ratios import percentage
from geoevents.operators.projection import sum_where, with_columns_once
from geoevents.operators.scratch import materialize_with_metrics
from geoevents.plans.records import (
    IDENTITY_COLUMNS,
    LOCATION_COLUMNS,
    assign_cells,
    has_coordinates,
    with_coordinates,
    with_event_date,
)
from geoevents.quality.declared import AcceptedValues

# A hot location must meet both thresholds: a minimum record count, and a 1/N share of all records with coordinates.
HOT_LOCATION_MIN_RECORDS = 10
HOT_LOCATION_SHARE_DENOMINATOR = 100


def find_duplicate_events(records: DataFrame) -> DataFrame:
    """Return the natural keys shared by multiple records, with their record and distinct description counts."""
    versions = (
        with_coordinates(records)
        .groupBy(*IDENTITY_COLUMNS, *text_digest("description"))
        .count()
    )
    return (
        versions.groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sum("count").alias("record_count"), count("*").alias("description_count")
        )
        .filter("record_count > 1")
    )


def find_unknown_categories(records: DataFrame) -> DataFrame:
    """Return the categories that would be classified as ``other``, with their count and percentage of all records."""
    total_count = records.select(count("*")).scalar()
    return (
        records.filter(AcceptedValues("stg", "category", KNOWN_CATEGORIES).is_broken())
        .groupBy(col("category").alias("category_name"))
        .agg(count("*").alias("record_count"))
        .withColumn("record_pct", percentage(col("record_count"), total_count))
    )


def profile_category_coverage(records: DataFrame) -> DataFrame:
    """Compute field completeness percentages and the date range for each category, including null."""
    completeness_checks = {
        "located_pct": has_coordinates(),
        "on_globe_pct": is_valid_location(col("latitude"), col("longitude")),
        "dated_pct": isnotnull("event_date"),
        "named_pct": has_text("name"),
        "described_pct": has_text("description"),
    }
    return (
        with_event_date(with_coordinates(records))
        .groupBy(col("category").alias("category_name"))
        .agg(
            count("*").alias("record_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in completeness_checks.items()
            ),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .withColumns(
            {
                name: percentage(col(name), col("record_count"))
                for name in completeness_checks
            }
        )
    )


def find_suspect_locations(records: DataFrame) -> DataFrame:
    """Find locations that distort the map: out of range, at (0, 0), or hot, such as a geocoder's fallback point.

    Counting every location would shuffle nearly every record. A hot location's cell must also meet the
    threshold, and there are at most :data:`HOT_LOCATION_SHARE_DENOMINATOR` such cells, so records are
    counted per cell first and only the remaining candidates are grouped by location.
    """
    with_cells = assign_cells(records)
    cells, located_count = materialize_with_metrics(
        with_cells.groupBy(*CELL).agg(count("*").alias("in_cell")), F.sum("in_cell")
    )
    hot_threshold = max(
        HOT_LOCATION_MIN_RECORDS, -(-located_count // HOT_LOCATION_SHARE_DENOMINATOR)
    )
    hot_cells = cells.filter(col("in_cell") >= hot_threshold)

    latitude = col("latitude")
    longitude = col("longitude")
    is_origin = (latitude == 0) & (longitude == 0)
    invalid_reason = when(~is_valid_location(latitude, longitude), "off_globe").when(
        is_origin, "origin"
    )
    suspect_locations = (
        with_cells.join(broadcast(hot_cells), list(CELL), "left")
        .filter(isnotnull("in_cell") | invalid_reason.isNotNull())
        .groupBy(*LOCATION_COLUMNS, *CELL)
        .agg(
            count("*").alias("record_count"),
            count_distinct("category").alias("category_count"),
        )
        .withColumn(
            "reason", invalid_reason.when(col("record_count") >= hot_threshold, "pile")
        )
        .filter("reason is not null")
    )
    cell_pct = percentage(col("record_count"), col("in_cell")).alias("cell_pct")
    return suspect_locations.join(cells, list(CELL)).select(
        *LOCATION_COLUMNS, "reason", "record_count", "category_count", cell_pct
    )


def count_recoverable_years(records: DataFrame) -> DataFrame:
    """Count, per category and year, records with a valid date and those with an invalid date but a recoverable year.

    Date strings repeat heavily, so they are pre-aggregated and each distinct string is parsed once per category.
    """
    date_counts = (
        records.filter("category is not null and date is not null")
        .groupBy("category", "date")
        .count()
    )
    year = coalesce(F.year("event_date"), parse_year_lenient("date"))
    is_valid = isnotnull("event_date")
    return (
        with_columns_once(with_event_date(date_counts), year=year)
        .filter("year is not null")
        .groupBy(col("category").alias("category_name"), "year")
        .agg(
            sum_where(is_valid, "count").alias("valid_count"),
            sum_where(~is_valid, "count").alias("recovered_count"),
        )
    )
