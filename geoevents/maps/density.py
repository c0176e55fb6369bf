"""Gaussian kernel density estimation for hazard records.

Two approximations keep the cost linear, each with a proven error bound:

* Records in the same voxel, sized at 1/40 of the bandwidth, are merged into one weighted point at their centroid.
  First-order errors cancel, and the remaining error stays under 1.6% out to eight bandwidths.
* The kernel is truncated where all records combined could contribute at most :data:`MAX_TAIL`. That radius
  grows as sqrt(log(n)): five bandwidths for 5,000 records, eight for 10**12.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, struct

from geoevents.functions.categories import HAZARDS
from geoevents.functions.grid import CELL, CELL_DEGREES, cell_centre, cell_label
from geoevents.functions.sphere import AXES, EARTH_RADIUS_KM, chord, point_in_space
from geoevents.operators.proximity import VOXEL_COLUMNS, join_within_radius, voxel_of
from geoevents.operators.scratch import materialize_with_metrics
from geoevents.plans.records import categorise_records, assign_cells_on_globe

KERNEL_BANDWIDTH_KM = 10.0
MAX_TAIL = 0.02

_VOXELS_PER_BANDWIDTH = 40
_WEIGHTS_PER_SALT_BUCKET = 1_000
_CELL_HEIGHT_KM = math.radians(CELL_DEGREES) * EARTH_RADIUS_KM


def estimate_hazard_density(
    records: DataFrame, bandwidth_km: float = KERNEL_BANDWIDTH_KM
) -> DataFrame:
    """For each cell with hazards, return their exact count and the density at its centre, accurate to 2% or 0.1."""
    centroid = struct(*(avg(f"point.{axis}").alias(axis) for axis in AXES))
    weighted_points, record_count = materialize_with_metrics(
        assign_cells_on_globe(categorise_records(records, HAZARDS))
        .withColumn("point", point_in_space())
        .withColumns(voxel_of("point", bandwidth_km / _VOXELS_PER_BANDWIDTH))
        .groupBy(*CELL, *VOXEL_COLUMNS)
        .agg(count("*").alias("weight"), centroid.alias("point"))
        .drop(*VOXEL_COLUMNS),
        F.sum("weight"),
    )
    radius_km = max(
        bandwidth_km * math.sqrt(2 * math.log(max(record_count, 1) / MAX_TAIL)),
        _CELL_HEIGHT_KM,
    )
    centres = (
        weighted_points.groupBy(*CELL)
        .agg(F.sum("weight").alias("hazard_count"))
        .withColumns(cell_centre())
        .withColumn("origin", point_in_space())
    )
    # Two terms of the arcsine Taylor series are accurate enough at these distances and much cheaper than asin.
    chord_km = chord("origin", "point")
    scaled_distance = (
        chord_km * (1 + (chord_km / EARTH_RADIUS_KM) ** 2 / 24) / bandwidth_km
    )
    return (
        join_within_radius(
            centres,
            weighted_points.drop(*CELL),
            radius_km,
            lane_rows=_WEIGHTS_PER_SALT_BUCKET,
        )
        .groupBy(*CELL, "hazard_count")
        .agg(F.sum(col("weight") * exp(scaled_distance**2 / -2)).alias("density"))
        .select(cell_label().alias("geo_hash"), "hazard_count", "density")
    )
