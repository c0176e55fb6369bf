"""Detect near-duplicate records that probably describe the same event from different sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from geoevents.functions.sphere import point_in_space
from geoevents.operators.proximity import join_within_radius
from geoevents.operators.scratch import materialize
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    categorise_records,
    filter_valid_dates,
    on_globe,
)

DUPLICATE_RADIUS_KM = 1.0

_BLOCKING_KEY = ("category_name", "event_date")
_LOCATIONS_PER_SALT_BUCKET = 500

# Locations are sparse within a category and date, so large voxels add few false candidates and cut replication by 75%.
_VOXEL_RADII = 8


def find_near_duplicate_reports(
    records: DataFrame, radius_km: float = DUPLICATE_RADIUS_KM
) -> DataFrame:
    """Return pairs of distinct locations within ``radius_km`` that share a category and date.

    Records are pre-aggregated by location, so a hot location is one row per blocking key. Only locations
    within a few kilometres are compared, and dense areas are salted across several tasks.
    """
    location_counts = materialize(
        filter_valid_dates(on_globe(categorise_records(records)))
        .groupBy(*_BLOCKING_KEY, *LOCATION_COLUMNS)
        .count()
    )

    def build_join_side(suffix: str, point_column: str) -> DataFrame:
        suffixed_columns = (
            col(name).alias(f"{name}_{suffix}") for name in (*LOCATION_COLUMNS, "count")
        )
        return location_counts.select(
            *_BLOCKING_KEY, *suffixed_columns, point_in_space().alias(point_column)
        )

    pairs = join_within_radius(
        build_join_side("a", "origin"),
        build_join_side("b", "point"),
        radius_km,
        _BLOCKING_KEY,
        _LOCATIONS_PER_SALT_BUCKET,
        radius_km * _VOXEL_RADII,
    )
    return pairs.filter(
        "latitude_a < latitude_b or latitude_a = latitude_b and longitude_a < longitude_b"
    ).select(
        *_BLOCKING_KEY,
        "latitude_a",
        "longitude_a",
        "latitude_b",
        "longitude_b",
        "count_a",
        "count_b",
        "distance_km",
    )
