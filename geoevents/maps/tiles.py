"""Heat map aggregation at multiple zoom levels."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, radians, sin, when

from geoevents.functions.grid import CELL, CELL_DEGREES, TILE, tile_columns
from geoevents.functions.sphere import EARTH_RADIUS_KM
from geoevents.plans.records import categorise_records, assign_cells_on_globe

ZOOM_STEPS = (1, 5, 25)

_POLE_ROW = math.floor(90 / CELL_DEGREES)


def aggregate_zoom_levels(
    records: DataFrame, steps: Sequence[int] = ZOOM_STEPS
) -> DataFrame:
    """Count records per category group in tiles of ``step`` by ``step`` cells.

    Records are counted once per cell, then rolled up to each zoom level. Counts are also normalized by area,
    since tiles shrink towards the poles.
    """
    step = col("step")
    tiles = (
        assign_cells_on_globe(categorise_records(records))
        .groupBy(*CELL, "category_group")
        .count()
        .withColumn("step", explode(lit(list(steps))))
        .withColumns(tile_columns(step))
        .groupBy(step, *TILE, "category_group")
        .agg(F.sum("count").alias("event_count"))
    )
    tile_degrees = step * CELL_DEGREES
    south_lat = tile_degrees * col("tile_row")
    area_km2 = (
        EARTH_RADIUS_KM**2
        * radians(tile_degrees)
        * (sin(radians(south_lat + tile_degrees)) - sin(radians(south_lat)))
    )
    has_area = col("tile_row") * step < _POLE_ROW
    return tiles.withColumn(
        "per_1000_km2", when(has_area, 1000 * col("event_count") / area_km2)
    )
