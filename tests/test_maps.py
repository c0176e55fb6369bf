"""Test the density surface against the exact kernel sum and check that point sampling is unbiased."""

import itertools
from collections import Counter

import numpy as np
import pytest

from geoevents.maps import queries
from geoevents.maps.sampling import sample_points
from geoevents.sources.tables import read_places
from tests.support import (
    frame,
    get_physical_plan,
    record,
    collect_sorted_rows,
    select,
    write_tables,
)


@pytest.fixture(scope="module")
def piled_tables(tmp_path_factory) -> str:
    """Write two dense hotspots close together, plus single records at increasing distances from them."""
    hotspot_rows = [
        record("volcanoes", 0.1001, 0.1),
        record("volcanoes", 0.1001, 0.1009),
    ] * 100_000
    sparse_rows = [
        record("fireballs", row * 0.2 + 0.19, column * 0.2 + 0.19)
        for row in range(4)
        for column in range(5)
    ]
    return write_tables(
        tmp_path_factory.mktemp("piled"), raw_places=hotspot_rows + sparse_rows
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "piled_tables"])
def test_density_matches_exact_kernel_sum_within_tolerance(request, spark, tables):
    folder = request.getfixturevalue(tables)
    hazards_sql = (
        "from records where on_globe and category_group = 'hazard' group by all"
    )
    lats, lons, weights = np.array(
        select(folder, f"radians(lat), radians(lon), count(*) {hazards_sql}")
    ).T
    cells = select(
        folder,
        f"region, count(*), least(cell_row * 0.2 + 0.1, 90), cell_column * 0.2 + 0.1 {hazards_sql}",
    )
    actual = collect_sorted_rows(queries.hazard_density_surface(spark, folder))
    assert [row[:2] for row in actual] == [cell[:2] for cell in cells]
    for (_, _, density), (_, _, *centre) in zip(actual, cells):
        centre_lat, centre_lon = np.radians(np.array(centre, float))
        lon_term = (
            np.cos(lats) * np.cos(centre_lat) * np.sin((lons - centre_lon) / 2) ** 2
        )
        km = (
            2
            * 6371
            * np.arcsin(
                np.minimum(1, np.sqrt(np.sin((lats - centre_lat) / 2) ** 2 + lon_term))
            )
        )
        assert density == pytest.approx(
            weights @ np.exp(-(km**2) / 200), rel=0.02, abs=0.1
        )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_sample_is_weighted_subset_independent_of_row_order(request, spark, tables):
    folder = request.getfixturevalue(tables)
    records = select(
        folder,
        "region, category_group, category, name, lat, lon from records where located",
    )
    stratum_sizes = Counter(row[:2] for row in records if row[2] is not None)
    sampled_rows = collect_sorted_rows(queries.map_point_sample(spark, folder))
    expected = [
        (*key, n + 1, size / min(size, 5))
        for key, size in stratum_sizes.items()
        for n in range(min(size, 5))
    ]
    assert [row[:4] for row in sampled_rows] == sorted(expected)
    assert Counter(row[:2] + row[4:] for row in sampled_rows) <= Counter(records)
    assert (
        collect_sorted_rows(sample_points(read_places(spark, folder).repartition(7)))
        == sampled_rows
    )


def test_name_column_is_shuffled_only_after_window_group_limit(spark, sample_tables):
    plan_nodes = get_physical_plan(
        queries.map_point_sample(spark, sample_tables)
    ).splitlines()
    shuffle_inputs = [
        child
        for node, child in itertools.pairwise(plan_nodes)
        if "Exchange hashpartitioning" in node
    ]
    assert any("WindowGroupLimit" in node for node in shuffle_inputs)
    assert all(
        "WindowGroupLimit" in node or "name#" not in node for node in shuffle_inputs
    )


def test_duplicate_records_are_sampled_individually(spark):
    cell_count = 1500
    names = ["copy"] * 10 + list("abcdefghij")
    rows = [
        record(latitude=cell, name=name) for cell in range(cell_count) for name in names
    ]
    sampled_rows = collect_sorted_rows(
        sample_points(frame(spark, rows)), "geo_hash", "name"
    )
    duplicate_counts = Counter(cell for cell, name in sampled_rows if name == "copy")
    counts_per_cell = [
        *duplicate_counts.values(),
        *[0] * (cell_count - len(duplicate_counts)),
    ]
    # With 10 duplicates among 20 records, the number drawn in a sample of 5 is hypergeometric.
    assert np.mean(counts_per_cell) == pytest.approx(2.5, abs=0.1)
    assert np.var(counts_per_cell) == pytest.approx(5 * 0.5 * 0.5 * 15 / 19, abs=0.15)
