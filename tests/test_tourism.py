"""Tests for clustering, trip planning and the Pareto frontier against brute-force implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from geoevents.functions.categories import ATTRACTIONS
from geoevents.operators.projection import create_literal_df
from geoevents.tourism import queries
from geoevents.tourism.clusters import cluster_by_density
from geoevents.tourism.itineraries import plan_round_trips
from geoevents.tourism.shortlists import find_pareto_frontier
from tests.awkward import random_point_near_town
from tests.support import (
    assert_same_rows,
    distance_km,
    frame,
    find_connected_components,
    record,
    collect_sorted_rows,
    select,
)

DEGREES_PER_KM = 1 / 111.195


def brute_force_clusters(points: list[tuple]) -> list[tuple]:
    neighbors = {
        a: [b for b in points if abs(a[0] - b[0]) < 0.01 and distance_km(a, b) <= 1]
        for a in points
    }
    core_points = {point for point in points if len(neighbors[point]) >= 5}
    components = find_connected_components(
        (a, b) for a in core_points for b in neighbors[a] if b in core_points
    )
    labels = {point: min(component) for component in components for point in component}
    for point in set(points) - core_points:
        candidates = [
            (math.floor(distance_km(point, core) * 1000 + 0.5), core)
            for core in neighbors[point]
            if core in core_points
        ]
        if candidates:
            labels[point] = labels[min(candidates)[1]]
    cluster_sizes = Counter(labels.values())
    rows = [
        (
            *point,
            "core" if point in core_points else "border",
            *label,
            cluster_sizes[label],
        )
        for point, label in labels.items()
    ]
    return rows + [
        (*point, "noise", None, None, None) for point in points if point not in labels
    ]


def shortest_trip_km(origin: tuple, attractions: set[tuple]) -> float:
    lengths = []
    for category_order in itertools.permutations({row[0] for row in attractions}):
        min_distances = {origin: 0.0}
        for candidates in [
            *(
                [row[1:] for row in attractions if row[0] == category]
                for category in category_order
            ),
            [origin],
        ]:
            min_distances = {
                b: min(km + distance_km(a, b) for a, km in min_distances.items())
                for b in candidates
            }
        lengths.append(min_distances[origin])
    return min(lengths)


def brute_force_risky_km(
    start: tuple, end: tuple, high_risk_cells: set[tuple]
) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple:
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    leg_km = distance_km(start, end)
    num_steps = 20 * math.ceil(leg_km / 20)
    endpoints = [to_unit_vector(*map(math.radians, point)) for point in (start, end)]
    risky_km = 0.0
    for fraction in ((step + 0.5) / num_steps for step in range(num_steps)):
        x, y, z = (
            p * math.sin((1 - fraction) * leg_km / 6371)
            + q * math.sin(fraction * leg_km / 6371)
            for p, q in zip(*endpoints)
        )
        sample_point = math.atan2(z, math.hypot(x, y)), math.atan2(y, x)
        risky_km += (
            leg_km
            / num_steps
            * (
                tuple(math.floor(math.degrees(angle) / 0.2) for angle in sample_point)
                in high_risk_cells
            )
        )
    return risky_km


def collect_clusters(spark, points, **options) -> list[tuple]:
    return collect_sorted_rows(
        cluster_by_density(
            create_literal_df(spark, points, "latitude double, longitude double"),
            **options,
        )
    )


def test_landmark_clusters_match_brute_force_on_sample_data(spark, sample_tables):
    points = select(
        sample_tables,
        "distinct lat, lon from records where on_globe and category_group = 'landmark'",
    )
    assert_same_rows(
        collect_sorted_rows(queries.landmark_clusters(spark, sample_tables)),
        brute_force_clusters(points),
    )


@pytest.mark.usefixtures("spread_out")
def test_clustering_handles_dense_areas_poles_and_antimeridian(spark):
    rng = random.Random(1)
    points = sorted(
        {random_point_near_town(rng, rng.choice([0.002, 0.03])) for _ in range(700)}
    )
    expected = brute_force_clusters(points)
    assert {row[2] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(collect_clusters(spark, points, crowd_points=1), expected)


@pytest.mark.parametrize(("gap_km", "clusters"), [(0.999, 1), (1.001, 2)])
def test_dense_clusters_merge_only_if_nearest_points_are_within_radius(
    spark, gap_km, clusters
):
    west_points = [(0.001, (0.5 - step / 500) * DEGREES_PER_KM) for step in range(60)]
    east_points = [
        (0.001, (0.5 + gap_km + step / 500) * DEGREES_PER_KM) for step in range(60)
    ]
    actual = collect_clusters(spark, west_points + east_points)
    assert len({row[3:] for row in actual}) == clusters
    assert_same_rows(actual, brute_force_clusters(west_points + east_points))


def test_pareto_frontier_keeps_ties_and_drops_dominated_rows(spark):
    rng = random.Random(2)
    risks = [
        0.0,
        0.01,
        40.95,
        40.96,
        81.91,
        81.92,
        100.0,
        *(rng.randrange(10_001) / 100 for _ in range(20)),
    ]
    scores = [(risk, rng.randrange(10) * 10.0) for risk in rng.choices(risks, k=500)]
    scores = [
        (risk, tourism, int(risk - tourism + 100) // 8 + rng.randrange(3))
        for risk, tourism in scores
    ]
    scores_df = create_literal_df(
        spark,
        [(cell_row, 0, 10, *score) for cell_row, score in enumerate(scores)],
        "cell_row int, cell_column int, total_count int, risk_index double, tourism_index double, landmark_count int",
    )
    non_dominated = [
        a
        for a in scores
        if not any(
            b != a and b[0] <= a[0] and b[1] >= a[1] and b[2] >= a[2] for b in scores
        )
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_pareto_frontier(scores_df),
            "risk_index",
            "tourism_index",
            "landmark_count",
        ),
        non_dominated,
    )


def group_trips_by_site(stops_df) -> dict[int, list]:
    trips = defaultdict(list)
    for stop in stops_df.orderBy("stop_no").collect():
        trips[stop.site_id].append(stop)
    return trips


def plan_trip_from_origin(spark, records: list[dict]) -> list:
    site_df = create_literal_df(
        spark, [(1, 0.1, 0.1)], "site_id bigint, latitude double, longitude double"
    )
    return group_trips_by_site(plan_round_trips(site_df, frame(spark, records)))[1]


def test_every_trip_visits_a_safe_attraction_per_category(spark, sample_tables):
    sites = select(
        sample_tables,
        "site_id, lat, lon from sites where on_globe and purpose = 'tourism'",
    )
    safe_places = select(
        sample_tables,
        "category, lat, lon from records join cells using (region) where on_globe and risk_level not like 'High%'",
    )
    trips = group_trips_by_site(queries.tour_itineraries(spark, sample_tables))
    assert len(trips) == len(sites)
    for site_id, *origin in sites:
        trip = trips[site_id]
        visited = [
            (stop.category, stop.latitude, stop.longitude)
            for stop in trip
            if stop.category
        ]
        assert set(visited) <= set(safe_places) and sorted(
            row[0] for row in visited
        ) == sorted(ATTRACTIONS)
        route = [(stop.latitude, stop.longitude) for stop in trip]
        assert route[0] == route[-1] == tuple(origin) and trip[
            0
        ].attraction_count == len(visited)
        leg_distances = [0, *itertools.starmap(distance_km, itertools.pairwise(route))]
        assert [stop.leg_km for stop in trip] == pytest.approx(leg_distances) and trip[
            0
        ].trip_km == pytest.approx(sum(leg_distances))


def test_trips_are_near_optimal_without_high_risk_cells(spark):
    rng = random.Random(1)
    attractions = {
        (category, rng.uniform(0, 9), rng.uniform(0, 9))
        for category in ATTRACTIONS
        for _ in range(12)
    }
    sites = [
        (site_id, rng.uniform(-3, 12), rng.uniform(-3, 12)) for site_id in range(40)
    ]
    sites_df = create_literal_df(
        spark, sites, "site_id bigint, latitude double, longitude double"
    )
    trips = group_trips_by_site(
        plan_round_trips(sites_df, frame(spark, itertools.starmap(record, attractions)))
    )
    detour_ratios = [
        trips[site_id][0].trip_km / shortest_trip_km(tuple(origin), attractions)
        for site_id, *origin in sites
    ]
    assert (
        min(detour_ratios) > 0.999999
        and max(detour_ratios) < 3
        and sum(detour_ratios) / len(detour_ratios) < 1.03
    )


def test_trip_visits_sole_cave_regardless_of_distance_and_reports_risky_km(spark):
    trip = plan_trip_from_origin(
        spark,
        [
            record("caves", 0.1, 0.1 + 2000 * DEGREES_PER_KM),
            *[record("tornadoes", 0.1, 9.1)] * 10,
        ],
    )
    assert [stop.category for stop in trip] == [None, "caves", None]
    assert trip[0].trip_km == pytest.approx(4000, abs=1) and trip[
        1
    ].risky_km == pytest.approx(0.2 / DEGREES_PER_KM, abs=1)


@pytest.mark.usefixtures("spread_out")
def test_risky_km_matches_brute_force_including_poles_and_antimeridian(spark):
    def random_point_near(lat: float, lon: float, max_lon_offset: float) -> tuple:
        return (
            lat + rng.uniform(-0.4, 0.4),
            (lon + rng.uniform(-max_lon_offset, max_lon_offset) + 180) % 360 - 180,
        )

    rng = random.Random(3)
    areas = [
        (0, 0, 0.5),
        (-35, 180, 0.5),
        (70, 20, 2),
        (89.59, 0, 180),
        (-89.59, 0, 180),
    ]
    hazards = [
        random_point_near(*area) for area in areas for _ in range(int(6 + 3 * area[2]))
    ]
    high_risk_cells = {
        tuple(math.floor(degrees / 0.2) for degrees in point) for point in hazards
    }
    records = [record("tornadoes", *point) for point in hazards] * 10
    records += [
        record(category, *random_point_near(*area))
        for area in areas * 3
        for category in ATTRACTIONS
    ]
    sites = [
        (site_id, *random_point_near(*area)) for site_id, area in enumerate(areas * 30)
    ]
    sites_df = create_literal_df(
        spark, sites, "site_id bigint, latitude double, longitude double"
    )
    trips = group_trips_by_site(plan_round_trips(sites_df, frame(spark, records)))
    legs = [leg for trip in trips.values() for leg in itertools.pairwise(trip)]
    expected_risky_km = [
        brute_force_risky_km(
            (a.latitude, a.longitude), (b.latitude, b.longitude), high_risk_cells
        )
        for a, b in legs
    ]
    assert len(legs) == 4 * len(sites) and sum(km > 0 for km in expected_risky_km) > 100
    assert [destination.risky_km for _, destination in legs] == pytest.approx(
        expected_risky_km
    )


def test_trip_chooses_farther_cave_to_avoid_high_risk_cell(spark):
    caves_beyond_hazard = [record("caves", 0.1, 0.45 + i / 100) for i in range(5)]
    trip = plan_trip_from_origin(
        spark,
        [
            *caves_beyond_hazard,
            record("caves", 0.1, -0.7),
            *[record("tornadoes", 0.1, 0.3)] * 10,
        ],
    )
    assert [(stop.longitude, stop.risky_km) for stop in trip] == [
        (0.1, 0),
        (-0.7, 0),
        (0.1, 0),
    ]


def test_trip_reorders_stops_to_avoid_high_risk_cell(spark):
    def get_middle_category_and_risky_km(records: list[dict]) -> tuple:
        trip = plan_trip_from_origin(spark, records)
        return trip[2].category, sum(stop.risky_km for stop in trip)

    corner_records = [
        record("caves", 0.1, 0.9),
        record("megalithic_sites", 0.9, 0.9),
        record("thermal_springs", 0.9, 0.1),
    ]
    south_edge_records = [record("tornadoes", 0.1, 0.5)] * 10 + [
        record("caves", 0.1, 0.5)
    ]
    assert get_middle_category_and_risky_km(corner_records) == ("megalithic_sites", 0)
    assert get_middle_category_and_risky_km(corner_records + south_edge_records) == (
        "caves",
        0,
    )
