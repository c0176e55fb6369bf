"""Test operators against brute force, using large-data query plans and thresholds low enough to cover every branch."""

import itertools
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from geoevents.functions.sphere import point_in_space
from geoevents.operators.components import connected_components, label_adjacent_cells
from geoevents.operators.concurrency import run_concurrently
from geoevents.operators.joins import join_in_lanes, semi_join, anti_join
from geoevents.operators.nearest import NearestIndex
from geoevents.operators.ordering import (
    with_running_total_and_lead,
    top_n,
    with_position,
)
from geoevents.operators.projection import create_literal_df
from geoevents.operators.proximity import join_within_radius
from geoevents.operators.radius_totals import ProbeIndex, aggregate_within_radius
from geoevents.operators.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.awkward import random_point_near_town
from tests.support import (
    assert_same_rows,
    distance_km,
    find_connected_components,
    get_physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def group_nodes_by_label(labelled_nodes) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labelled_nodes:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def generate_random_points(seed: int, count: int) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    return sorted(
        {
            random_point_near_town(rng, rng.choice([0.0001, 0.01, 0.2]))
            for _ in range(count)
        }
    )


def make_probe_df(spark, coordinates):
    df = create_literal_df(
        spark,
        [(i, *lat_lon) for i, lat_lon in enumerate(coordinates)],
        "id int, a double, b double",
    )
    return df.select("id", point_in_space("a", "b").alias("origin"))


def make_point_df(spark, coordinates):
    rows = [(i, i % 3, *lat_lon) for i, lat_lon in enumerate(coordinates)]
    points_df = create_literal_df(
        spark, rows, "number int, kind int, latitude double, longitude double"
    )
    return points_df.withColumn("point", point_in_space())


def test_connected_components_handle_long_chains_and_large_stars_across_partitions(
    spark,
):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**61), 2**61), 1500)
    edges = [
        *itertools.pairwise(nodes[:600]),
        *((nodes[600], node) for node in nodes[600:1000]),
    ]
    edges += [tuple(rng.choices(nodes[1000:], k=2)) for _ in range(250)]
    result_df = connected_components(
        create_literal_df(spark, edges, "source bigint, target bigint")
    )
    assert group_nodes_by_label(
        collect_sorted_rows(result_df)
    ) == find_connected_components(edges)


def test_cell_adjacency_includes_edges_and_corners_in_3d(spark):
    rng = random.Random(2)
    cells = {tuple(rng.randrange(-7, 7) for _ in range(3)) for _ in range(250)}
    adjacent_pairs = [
        (a, b)
        for a in cells
        for b in cells
        if all(abs(p - q) <= 1 for p, q in zip(a, b))
    ]
    result_df = label_adjacent_cells(
        create_literal_df(spark, cells, "x int, y int, z int"), ["x", "y", "z"]
    )
    labelled_cells = [
        (row[:3], row[3])
        for row in collect_sorted_rows(result_df, "x", "y", "z", "component")
    ]
    assert group_nodes_by_label(labelled_cells) == find_connected_components(
        adjacent_pairs
    )


def test_positions_are_consecutive_across_partitions(spark):
    values = random.Random(3).sample(range(10_000), 500)
    result_df = with_position(
        create_literal_df(spark, zip(values), "value int"), [desc("value")]
    )
    assert collect_sorted_rows(result_df) == list(
        enumerate(sorted(values, reverse=True), 1)
    )


def test_running_total_and_lead_cross_partition_boundaries(spark):
    rows = [("hot", step, step % 2) for step in range(300)] + [
        ("other", 5, 1),
        ("zed", 1, 1),
        ("zed", 2, 0),
    ]
    df = create_literal_df(spark, rows, "key string, step int, flag int")
    result_df = with_running_total_and_lead(
        df, "key", ["step"], tally=col("flag"), carried=col("step")
    )
    expected = []
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        group = list(group)
        totals = itertools.accumulate(flag for _, _, flag in group)
        next_steps = [step for _, step, _ in group[1:]] + [None]
        expected += [
            (*row, total, next_step)
            for row, total, next_step in zip(group, totals, next_steps)
        ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_salted_join_preserves_all_pairs_and_distributes_skewed_key(spark):
    rows = [(0 if i < 40 else i, i) for i in range(60)]
    joined_df = join_in_lanes(
        create_literal_df(spark, rows, "key int, a int"),
        create_literal_df(spark, rows, "key int, b int"),
        ["key"],
        lane_rows=4,
    )
    assert collect_sorted_rows(joined_df, "a", "b") == [
        (a, b) for key_a, a in rows for key_b, b in rows if key_a == key_b
    ]
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() > 1
    )


def test_null_join_keys_match_nulls_but_not_empty_strings(spark):
    left_df = create_literal_df(
        spark, [(None, 1), ("", 1), ("a", None), ("a", 1)], "x string, y int"
    )
    right_df = create_literal_df(
        spark, [(None, 1), (None, 1), ("a", None)], "x string, y int"
    )
    assert collect_sorted_rows(semi_join(left_df, right_df, ["x", "y"])) == [
        (None, 1),
        ("a", None),
    ]
    assert collect_sorted_rows(anti_join(left_df, right_df, ["x", "y"])) == [
        ("", 1),
        ("a", 1),
    ]


@pytest.mark.parametrize("options", [{}, {"side_km": 30, "lane_rows": 10}])
def test_radius_join_matches_brute_force(spark, options):
    probes = generate_random_points(4, 60)
    points = generate_random_points(5, 300)
    result_df = join_within_radius(
        make_probe_df(spark, probes), make_point_df(spark, points), 5, **options
    )
    all_pairs = [
        (a, b, distance_km(probe, point))
        for a, probe in enumerate(probes)
        for b, point in enumerate(points)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "number", "distance_km"),
        [row for row in all_pairs if row[2] <= 5],
    )


def test_radius_aggregation_handles_multiple_levels_of_dense_cells(spark, monkeypatch):
    monkeypatch.setattr("geoevents.operators.radius_totals.PROBES_PER_LANE", 4)
    probes = generate_random_points(6, 60)
    points = generate_random_points(7, 1500)
    result_df = aggregate_within_radius(
        make_probe_df(spark, probes),
        make_point_df(spark, points),
        20,
        {"number": F.sum},
        ["kind"],
        leaf_points=30,
    )
    neighbours = defaultdict(list)
    for (probe_id, probe), (point_id, point) in itertools.product(
        enumerate(probes), enumerate(points)
    ):
        if (km := distance_km(probe, point)) <= 20:
            neighbours[probe_id, point_id % 3].append((point_id, km))
    expected = [
        (*key, sum(hit[0] for hit in hits), min(hit[1] for hit in hits))
        for key, hits in neighbours.items()
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "kind", "number", "nearest_km"), expected
    )


def test_probe_index_is_reused_across_batches_without_repeating_explode(
    spark, monkeypatch
):
    monkeypatch.setattr("geoevents.operators.radius_totals.PROBES_PER_LANE", 4)
    probes = generate_random_points(6, 60)
    explode_marker = "explode(sequence(FLOOR"
    assert explode_marker in get_physical_plan(
        aggregate_within_radius(
            make_probe_df(spark, probes), make_point_df(spark, probes), 20, {}
        )
    )
    index = ProbeIndex(make_probe_df(spark, probes), 20)
    for points in (generate_random_points(10, 200), generate_random_points(11, 50), []):
        result_df = index.totals(make_point_df(spark, points), {"number": F.sum})
        neighbours = [
            [i for i, point in enumerate(points) if distance_km(probe, point) <= 20]
            for probe in probes
        ]
        assert collect_sorted_rows(result_df, "id", "number") == [
            (probe_id, sum(hits)) for probe_id, hits in enumerate(neighbours) if hits
        ]
        assert explode_marker not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("point_count", "groups", "radius_km"),
    [(900, [], math.inf), (900, ["kind"], 10), (2, [], math.inf)],
)
def test_knn_search_matches_brute_force_for_near_and_distant_probes(
    spark, point_count, groups, radius_km
):
    probes = [*generate_random_points(8, 60), (-47.6, 59.2), (90.0, 0.0), (40.0, 90.0)]
    points = generate_random_points(9, point_count)
    index = NearestIndex(
        make_point_df(spark, points), 3, groups, leaf_points=4, max_branches=7
    )
    result_df = index.search(make_probe_df(spark, probes), radius_km)
    candidates = defaultdict(list)
    for (probe_id, probe), (point_id, point) in itertools.product(
        enumerate(probes), enumerate(points)
    ):
        if (km := distance_km(probe, point)) <= radius_km:
            candidates[probe_id, point_id % 3 if groups else 0].append(
                (math.floor(km * 1000 + 0.5), *point, point_id)
            )
    expected = [
        (probe_id, position, hit[-1])
        for (probe_id, _), hits in candidates.items()
        for position, hit in enumerate(sorted(hits)[:3], 1)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df.select("id", "position", "found.number")),
        expected,
    )


@pytest.mark.parametrize("max_branches", [7, 1000])
def test_improve_refines_candidate_to_nearest_neighbour_in_group(spark, max_branches):
    probes = [*generate_random_points(8, 60), (-47.6, 59.2), (90.0, 0.0)]
    points = generate_random_points(9, 900)
    points_df = make_point_df(spark, points)
    index = NearestIndex(
        points_df, 3, ["kind"], leaf_points=4, max_branches=max_branches
    )
    candidates_df = points_df.filter("number < 6").selectExpr("kind", "point as known")
    result_df = index.improve(
        make_probe_df(spark, probes).join(candidates_df, expr("id % 3 = kind"))
    )
    expected = []
    for probe_id, probe in enumerate(probes):
        sort_keys = [
            (math.floor(distance_km(probe, point) * 1000 + 0.5), *point, i)
            for i, point in enumerate(points)
        ]
        expected.append((probe_id, min(sort_keys[probe_id % 3 :: 3])[-1]))
    assert collect_sorted_rows(result_df.select("id", "found.number")) == expected


def test_knn_candidate_pair_count_is_stable_with_ten_times_the_points(
    spark, monkeypatch
):
    def count_candidate_pairs(point_count: int) -> int:
        def join_and_count(*args):
            pairs_df = join_in_lanes(*args)
            counts.append(pairs_df.count())
            return pairs_df

        counts = []
        monkeypatch.setattr("geoevents.operators.nearest.join_in_lanes", join_and_count)
        points_df = spark.range(point_count, numPartitions=4).selectExpr(
            "rand(1) * 50 latitude", "rand(9) * 50 longitude"
        )
        probes_df = make_probe_df(
            spark,
            list(itertools.product([5.0 + 2 * step for step in range(20)], repeat=2)),
        )
        assert (
            NearestIndex(points_df.withColumn("point", point_in_space()), 3)
            .search(probes_df)
            .count()
            == 3 * 400
        )
        return sum(counts)

    assert count_candidate_pairs(200_000) < 1.5 * count_candidate_pairs(20_000)


def test_global_top_n_ranks_all_rows_when_limit_exceeds_row_count(spark):
    df = create_literal_df(spark, [(i * 5 % 12,) for i in range(12)], "value int")
    assert collect_sorted_rows(top_n(df, [desc("value")], 20)) == [
        (12 - value, value) for value in reversed(range(12))
    ]


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_file_path(df) -> str:
        return df.inputFiles()[0].removeprefix("file://")

    unscoped_path = get_file_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, [lambda: get_file_path(materialize(spark.range(3)))]
        )
        assert os.path.exists(scoped_path)
    assert unscoped_path.startswith(get_checkpoint_dir(spark)) and os.path.exists(
        unscoped_path
    )
    assert not os.path.exists(scoped_path)
