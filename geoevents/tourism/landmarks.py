"""Landmark locations and nearest-neighbour search, independent of the grid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from geoevents.functions.categories import LANDMARKS
from geoevents.functions.sphere import point_in_space
from geoevents.operators.joins import join_lookup
from geoevents.operators.nearest import NearestIndex
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    categorise_records,
    on_globe,
    build_location_probes,
)

NEAREST_LANDMARKS = 3


def select_tourism_sites(sites: DataFrame) -> DataFrame:
    """Return the ``site_id`` and typed location of tourism sites with valid coordinates."""
    return on_globe(sites.filter("purpose = 'tourism'")).select(
        "site_id", *LOCATION_COLUMNS
    )


def get_landmark_locations(records: DataFrame) -> DataFrame:
    """Return the distinct valid landmark locations, each with its ``landmark_count``."""
    return (
        on_globe(categorise_records(records, LANDMARKS))
        .groupBy(*LOCATION_COLUMNS)
        .agg(count("*").alias("landmark_count"))
    )


def find_nearest_landmarks(
    sites: DataFrame, locations: DataFrame, k: int = NEAREST_LANDMARKS
) -> DataFrame:
    """Find the ``k`` nearest landmark locations for each typed site, with no distance limit.

    Sites with identical coordinates share one search.
    """
    nearest = NearestIndex(locations.withColumn("point", point_in_space()), k).search(
        build_location_probes(sites)
    )
    return join_lookup(sites, nearest, LOCATION_COLUMNS, "inner").select(
        "site_id",
        "position",
        "found.latitude",
        "found.longitude",
        "distance_km",
        "found.landmark_count",
    )
