"""Count the records inside named polygons.

The point-in-polygon test uses ray casting: a point is inside a ring if an eastward ray from it
crosses the ring an odd number of times. Each ring is split into latitude strips one cell high.
Within a strip, longitude intervals that contain edges alternate with gaps that are entirely inside
or outside the ring. An equi-join matches each record to its interval. Most records fall in a gap
and need no edge test; the rest are tested against only the few edges in that interval.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zip_with,
)

from geoevents.functions.grid import CELL_DEGREES, grid_index, is_valid_location
from geoevents.functions.risk import indices
from geoevents.operators.projection import with_columns_once
from geoevents.operators.scratch import materialize
from geoevents.plans.records import categorise_records, on_globe
from geoevents.plans.tallies import GROUP_COUNT_COLUMNS, group_counts

# Strips are split into sectors of this width to make the join key selective.
_SECTOR_DEGREES = 5

# Padding that absorbs floating-point rounding at strip boundaries.
_MARGIN_DEGREES = 1e-9


def compare_territories(territories: DataFrame, records: DataFrame) -> DataFrame:
    """Return the group counts and both indices for each territory with a valid ring. Territories may overlap.

    The intervals are materialized first so that Spark has size statistics for them. As long as they
    are small enough to broadcast, the records are never shuffled.
    """
    rings = territories.filter(_is_valid_ring(col("boundary")))
    latitude = col("latitude")
    longitude = col("longitude")
    points = on_globe(categorise_records(records)).withColumns(
        {
            "strip": grid_index(latitude),
            "sector": _sector(longitude),
            "event_count": lit(1),
        }
    )
    candidates = points.join(
        materialize(_merge_edge_intervals(_edges_by_strip(rings))), ["strip", "sector"]
    )
    crossed_edges = F.filter(
        "edges",
        lambda edge: _spans_latitude(edge, latitude)
        & (longitude < _longitude_at(edge, latitude)),
    )
    crossings = col("crossings_beyond") + when(
        longitude < col("east"), array_size(crossed_edges)
    ).otherwise(0)
    with_crossings = with_columns_once(
        candidates.filter("west <= longitude and longitude < until"),
        crossings=crossings,
    )
    counts = (
        with_crossings.filter("crossings % 2 = 1")
        .groupBy("territory_id")
        .agg(*group_counts())
    )
    return (
        rings.select("territory_id", "territory_name")
        .join(counts, "territory_id", "left")
        .fillna(0, list(GROUP_COUNT_COLUMNS))
        .withColumns(indices())
    )


def _is_valid_ring(ring: Column) -> Column:
    return (array_size(ring) >= 3) & forall(
        ring, lambda vertex: is_valid_location(vertex.latitude, vertex.longitude)
    )


def _edges_by_strip(rings: DataFrame) -> DataFrame:
    """Return one row per ``edge`` and strip it intersects, with its ``west`` and ``east`` bounds in that strip."""
    next_vertices = expr(
        "concat(slice(boundary, 2, array_size(boundary)), slice(boundary, 1, 1))"
    )
    edges = zip_with(
        "boundary",
        next_vertices,
        lambda a, b: struct(least(a, b).alias("south"), greatest(a, b).alias("north")),
    )
    edge, strip = col("edge"), col("strip")
    bottom = strip * CELL_DEGREES - _MARGIN_DEGREES
    top = (strip + 1) * CELL_DEGREES + _MARGIN_DEGREES
    clipped_longitudes = (
        when(edge.south.latitude < bottom, _longitude_at(edge, bottom)).otherwise(
            edge.south.longitude
        ),
        when(edge.north.latitude > top, _longitude_at(edge, top)).otherwise(
            edge.north.longitude
        ),
    )
    return (
        rings.select("territory_id", explode(edges).alias("edge"))
        .withColumn(
            "strip",
            explode(
                sequence(
                    grid_index(edge.south.latitude), grid_index(edge.north.latitude)
                )
            ),
        )
        .withColumns(
            {"west": least(*clipped_longitudes), "east": greatest(*clipped_longitudes)}
        )
    )


def _merge_edge_intervals(edges: DataFrame) -> DataFrame:
    """Merge each strip's overlapping edges into longitude intervals.

    Collecting an interval's edges is safe because they come from one ring, which already fits in a row.

    No edge passes through the gap after an interval, so a ray cast from the gap has the same
    crossing parity at every latitude in the strip. If the gap is inside the ring, ``until``
    extends the interval to the start of the next one.
    """
    west_to_east = Window.partitionBy("territory_id", "strip").orderBy("west")
    previous_max_east = F.max("east").over(
        west_to_east.rowsBetween(Window.unboundedPreceding, -1)
    )
    mid_latitude = (col("strip") + 0.5) * CELL_DEGREES
    # A ring is closed, so the crossings east of an interval have the same parity as those up to its end.
    crossing_parity = F.sum("crossings").over(west_to_east) % 2
    return (
        edges.withColumn("after_gap", col("west") > previous_max_east)
        .withColumn("stretch", count_if("after_gap").over(west_to_east))
        .groupBy("territory_id", "strip", "stretch")
        .agg(
            collect_list("edge").alias("edges"),
            F.min("west").alias("west"),
            F.max("east").alias("east"),
            count_if(_spans_latitude(col("edge"), mid_latitude)).alias("crossings"),
        )
        .withColumns(
            {
                "crossings_beyond": crossing_parity,
                "next_west": lead("west").over(west_to_east),
            }
        )
        .withColumn("until", expr("if(crossings_beyond = 1, next_west, east)"))
        .withColumn(
            "sector", explode(sequence(_sector(col("west")), _sector(col("until"))))
        )
        .drop("stretch", "crossings", "next_west")
    )


def _sector(longitude: Column) -> Column:
    return floor(longitude / _SECTOR_DEGREES).cast("int")


def _spans_latitude(edge: Column, latitude: Column) -> Column:
    """Check if an edge spans a latitude. The northern endpoint is excluded so a ray through a vertex counts once."""
    return (edge.south.latitude <= latitude) & (latitude < edge.north.latitude)


def _longitude_at(edge: Column, latitude: Column) -> Column:
    south, north = edge.south, edge.north
    fraction = try_divide(latitude - south.latitude, north.latitude - south.latitude)
    return south.longitude + fraction * (north.longitude - south.longitude)
