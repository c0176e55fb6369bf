"""Plan short round trips from a site through a cave, a megalith and a thermal spring, with no distance limit.

Attractions in high-risk cells are excluded. The candidate stops for each category are the few nearest to the site,
those nearest to the other categories' nearest stops, and the nearest in the opposite direction. Among the routes
with one stop per category, the planner minimises distance through high-risk cells first, then total distance.
Without high-risk cells, the result is at most three times as long as the optimal trip, and on average within a few
percent of it. Legs follow great-circle paths.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bitmap_construct_agg,
    bitmap_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    cos,
    count_if,
    degrees,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    radians,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from geoevents.functions.categories import ATTRACTIONS
from geoevents.functions.grid import CELL, CELL_DEGREES, cell_of, grid_index
from geoevents.functions.risk import HIGH_RISK
from geoevents.functions.sphere import (
    EARTH_RADIUS_KM,
    chord_to_arc_km,
    chord,
    chord_between,
    point_to_lat_lon,
    interpolate_great_circle,
    point_in_space,
    round_to_metres,
)
from geoevents.operators.joins import join_lookup
from geoevents.operators.nearest import NearestIndex
from geoevents.operators.projection import (
    repartition_for_fanout,
    union_all,
    with_columns_once,
)
from geoevents.operators.scratch import materialize, materialize_with_metrics
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    categorise_records,
    on_globe,
    build_location_probes,
)
from geoevents.plans.tallies import score_cells

NEAREST_STOPS = 3

# Each leg is split into segments shorter than the cell height, so a segment spans at most two grid rows.
# Only segments that may cross the boundary of a high-risk cell are sampled in finer steps.
_SEGMENT_KM = 20.0
_STEPS_PER_SEGMENT = 20
_ROUNDING_DEGREES = 1e-6

_LAST_ROW = round(90 / CELL_DEGREES)
_LAST_COLUMN = round(180 / CELL_DEGREES)


def plan_round_trips(sites: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per stop of each typed site's trip, with the inbound leg's ``leg_km`` and ``risky_km``.

    Stop 0 and the last stop are the site itself and have a null category. A category is skipped only if it has no
    safe attraction anywhere; ``attraction_count`` is the number of categories visited.
    """
    high_risk_cells = materialize(
        score_cells(records).filter(col("risk_level") == HIGH_RISK).select(*CELL)
    )
    count_exprs = (count_if(col("category") == category) for category in ATTRACTIONS)
    attractions, *counts = materialize_with_metrics(
        _find_safe_attractions(records, high_risk_cells), *count_exprs
    )
    categories = [category for category, count in zip(ATTRACTIONS, counts) if count]

    candidates = repartition_for_fanout(
        materialize(_find_candidate_stops(build_location_probes(sites), attractions)),
        *LOCATION_COLUMNS,
    )
    with_legs = candidates.join(
        _compute_leg_risks(candidates, high_risk_cells), list(LOCATION_COLUMNS), "left"
    ).withColumn("legs", _build_legs())
    stops = with_columns_once(with_legs, best=_best_route(categories)).select(
        *LOCATION_COLUMNS,
        "stops",
        "legs",
        "best.route",
        posexplode("best.route").alias("stop_no", "number"),
    )
    inbound_leg = _get_leg(expr("route[greatest(stop_no - 1, 0)]"), col("number"))
    trips = stops.select(
        *LOCATION_COLUMNS,
        "stop_no",
        expr("stops[number] as stop"),
        inbound_leg.alias("leg"),
    )
    trips = trips.withColumn(
        "trip_km", F.sum("leg.leg_km").over(Window.partitionBy(*LOCATION_COLUMNS))
    )
    return join_lookup(sites, trips, LOCATION_COLUMNS, "inner").select(
        "site_id",
        "stop_no",
        *(f"stop.{name}" for name in ("category", "name", *LOCATION_COLUMNS)),
        "leg.leg_km",
        "leg.risky_km",
        "trip_km",
        lit(len(categories)).alias("attraction_count"),
    )


def _find_safe_attractions(records: DataFrame, high_risk_cells: DataFrame) -> DataFrame:
    return (
        on_globe(categorise_records(records, ATTRACTIONS))
        .groupBy("category", *LOCATION_COLUMNS)
        .agg(F.min(nullif("name", lit(""))).alias("name"))
        .withColumns({**cell_of(), "point": point_in_space()})
        .join(high_risk_cells, list(CELL), "left_anti")
        .drop(*CELL)
    )


def _find_candidate_stops(origins: DataFrame, attractions: DataFrame) -> DataFrame:
    """Return the candidate ``stops`` for each origin: the origin itself and up to six attractions per category."""
    index = NearestIndex(attractions, NEAREST_STOPS, groups=["category"])
    neighbours = materialize(index.search(origins))
    nearest = neighbours.filter("position = 1")
    opposite_point = interpolate_great_circle("origin", "found.point", lit(-1.0))
    match_columns = [*LOCATION_COLUMNS, "category", col("found.point").alias("known")]
    nearest_probes = neighbours.select(*match_columns).join(
        nearest.selectExpr(*LOCATION_COLUMNS, "found.point as origin"),
        list(LOCATION_COLUMNS),
    )
    extra_neighbours = index.improve(
        nearest_probes.union(nearest.select(*match_columns, opposite_point))
    )
    stop = struct(
        "category", "found.name", "found.latitude", "found.longitude", "found.point"
    ).alias("stop")
    origin_stop = expr(
        "struct(string(null) as category, string(null) as name, latitude, longitude, origin as point) stop"
    )
    candidates = union_all(
        [
            origins.select(*LOCATION_COLUMNS, origin_stop),
            neighbours.select(*LOCATION_COLUMNS, stop),
            extra_neighbours.select(*LOCATION_COLUMNS, stop),
        ]
    )
    return candidates.groupBy(*LOCATION_COLUMNS).agg(
        sort_array(collect_set("stop")).alias("stops")
    )


def _build_legs() -> Column:
    """Build a flattened lower-triangular matrix of ``leg_km`` and ``risky_km`` between stops, diagonal included."""

    def build_matrix_row(departure: Column, from_index: Column) -> Column:
        def build_leg(arrival: Column, to_index: Column) -> Column:
            risky_km = coalesce(
                try_element_at("risks", _leg_index(from_index, to_index)), lit(0.0)
            )
            leg_km = chord_to_arc_km(
                chord_between(departure["point"], arrival["point"])
            )
            return struct(leg_km.alias("leg_km"), risky_km.alias("risky_km"))

        return transform(F.slice("stops", 1, from_index + 1), build_leg)

    return flatten(transform("stops", build_matrix_row))


def _compute_leg_risks(candidates: DataFrame, high_risk_cells: DataFrame) -> DataFrame:
    """Return a ``risks`` map per origin, from leg index to distance in high-risk cells. Safe legs are omitted."""
    bands = broadcast(materialize(_build_risk_bands(high_risk_cells)))
    legs = (
        candidates.select("*", posexplode("stops").alias("from_no", "departure"))
        .select(
            "*",
            posexplode(F.slice("stops", 1, col("from_no"))).alias("to_no", "arrival"),
        )
        .filter("not departure.category <=> arrival.category")
        .select(
            *LOCATION_COLUMNS,
            _leg_index(col("from_no"), col("to_no")).alias("leg_no"),
            chord_to_arc_km(chord("departure.point", "arrival.point")).alias("leg_km"),
            *(
                col(f"{endpoint}.point").alias(endpoint)
                for endpoint in ("departure", "arrival")
            ),
        )
        .filter("leg_km > 0")
        .withColumn("strides", ceil(col("leg_km") / _SEGMENT_KM))
    )
    segment_steps = _find_risky_segments(legs, bands).withColumn(
        "step", explode(sequence(lit(0), lit(_STEPS_PER_SEGMENT - 1), "steps"))
    )
    sample_points = _with_interpolated_location(
        segment_steps, col("stride") + (col("step") + 0.5) / _STEPS_PER_SEGMENT
    )
    row, column = cell_of("passed.latitude", "passed.longitude").values()
    step_km = col("leg_km") / col("strides") / _STEPS_PER_SEGMENT
    return (
        _filter_intersecting_paths(sample_points, bands, (row, row), (column, column))
        .groupBy(*LOCATION_COLUMNS, "leg_no")
        .agg((F.sum("steps") * F.min(step_km)).alias("risky_km"))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            map_from_entries(collect_list(struct("leg_no", "risky_km"))).alias("risks")
        )
    )


def _find_risky_segments(legs: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the segments that may intersect a high-risk cell.

    ``steps`` is the weight of each sample: a segment within a single cell needs only one sample for all its steps.
    """
    segments = legs.withColumn("stride", explode(sequence(lit(0), col("strides") - 1)))
    latitude, longitude = (col(f"passed.{name}") for name in LOCATION_COLUMNS)
    half_height = col("half_height")
    half_width = col("half_width")
    half_segment_degrees = degrees(
        col("leg_km") / col("strides") / (2 * EARTH_RADIUS_KM)
    )
    midpoints = (
        _with_interpolated_location(segments, col("stride") + 0.5)
        .withColumn("half_height", half_segment_degrees + _ROUNDING_DEGREES)
        .withColumn(
            "half_width",
            half_height / cos(radians(least(F.abs(latitude) + half_height, lit(90.0)))),
        )
    )
    # A segment at the antimeridian or at a pole may intersect any grid column.
    wraps_around = F.abs(longitude) + half_width >= 180
    row_bounds = [grid_index(latitude + sign * half_height) for sign in (-1, 1)]
    column_bounds = [
        when(wraps_around, sign * _LAST_COLUMN).otherwise(
            grid_index(longitude + sign * half_width)
        )
        for sign in (-1, 1)
    ]
    steps_per_sample = when(
        expr("band % 2 = 0 and cells = 1"), _STEPS_PER_SEGMENT
    ).otherwise(1)
    return _filter_intersecting_paths(
        midpoints, bands, row_bounds, column_bounds
    ).select(*segments.columns, steps_per_sample.alias("steps"))


def _with_interpolated_location(legs: DataFrame, segment_offset: Column) -> DataFrame:
    """Add ``passed``, the location ``segment_offset`` segments along the leg."""
    point = interpolate_great_circle(
        "departure", "arrival", segment_offset / col("strides"), col("leg_km")
    )
    return legs.withColumn("passed", point).withColumn(
        "passed", point_to_lat_lon("passed")
    )


def _build_risk_bands(high_risk_cells: DataFrame) -> DataFrame:
    """Encode high-risk cells as a ``mask`` per band, with one byte per grid column (at most about 3 MB in total).

    A ``band`` is one grid row or two adjacent rows. Its ID is the sum of its first and last row indices.
    """
    row, column = map(col, CELL)
    mask = bitmap_construct_agg((column + _LAST_COLUMN) * 8)
    return (
        high_risk_cells.filter(
            (F.abs(row) <= _LAST_ROW) & (F.abs(column) <= _LAST_COLUMN)
        )
        .withColumn("band", explode(sequence(2 * row - 1, 2 * row + 1)))
        .groupBy("band")
        .agg(substring(mask, 1, 2 * _LAST_COLUMN + 1).alias("mask"))
    )


def _filter_intersecting_paths(
    paths: DataFrame,
    bands: DataFrame,
    row_bounds: Sequence[Column],
    column_bounds: Sequence[Column],
) -> DataFrame:
    """Keep paths with a high-risk cell within their inclusive grid bounds, adding ``band`` and the width in ``cells``."""
    (south, north), (west, east) = row_bounds, column_bounds
    with_bounds = with_columns_once(
        paths, band=south + north, west=west, cells=east - west + 1
    )
    mask_slice = substring("mask", col("west") + (_LAST_COLUMN + 1), col("cells"))
    return with_bounds.join(bands, "band").filter(bitmap_count(mask_slice) > 0)


def _best_route(
    categories: Sequence[str], selected_stops: Sequence[Column] = ()
) -> Column:
    """Add one stop per category and return the ``route`` of stop indices that minimises risk, then length."""
    if categories:
        stop_indices = array_compact(
            transform(
                "stops",
                lambda stop, index: when(stop["category"] == categories[0], index),
            )
        )
        return array_min(
            transform(
                stop_indices,
                lambda index: _best_route(categories[1:], [*selected_stops, index]),
            )
        )

    def score_route(route: Sequence[Column]) -> Column:
        legs = [_get_leg(a, b) for a, b in pairwise(route)]
        risk, length = (
            round_to_metres(sum((leg[name] for leg in legs), lit(0.0)))
            for name in ("risky_km", "leg_km")
        )
        return struct(
            risk.alias("risk"), length.alias("length"), array(*route).alias("route")
        )

    # A route and its reverse are equivalent, so the rotations of three stops cover every permutation.
    routes = [
        [lit(0), *selected_stops[offset:], *selected_stops[:offset], lit(0)]
        for offset in range(len(selected_stops))
    ]
    return array_min(array(*map(score_route, routes or [[lit(0)]])))


def _get_leg(from_index: Column, to_index: Column) -> Column:
    return col("legs")[
        _leg_index(greatest(from_index, to_index), least(from_index, to_index))
    ]


def _leg_index(high_index: Column, low_index: Column) -> Column:
    return shiftright(high_index * (high_index + 1), 1) + low_index
