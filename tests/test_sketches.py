"""Test that sketch estimates match exact results within their stated error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from geoevents.sketches.coverage import (
    PERCENTILES,
    estimate_date_quantiles,
    estimate_distinct_coverage,
)
from geoevents.sketches.heavy_cells import find_heavy_hitter_cells
from geoevents.sources.tables import read_places
from tests.support import (
    get_physical_plan,
    record,
    collect_sorted_rows,
    select,
    write_tables,
)


@pytest.fixture(scope="module")
def long_tailed_tables(tmp_path_factory) -> str:
    """Write a single category with enough distinct cells and dates to exceed every sketch's capacity."""
    rng = random.Random(1)
    rows = [
        record(
            "caves",
            int(rng.paretovariate(0.25)) % 50_000,
            date=f"{rng.randrange(1000, 2101)}-03-1{n % 10}",
        )
        for n in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("long_tailed"), raw_places=rows)


@pytest.fixture(params=["sample_tables", "awkward_tables", "long_tailed_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def records(spark, folder):
    return read_places(spark, folder).repartition(6)


def test_distinct_counts(records, folder):
    expected = select(
        folder,
        """scope, scope_name, count(*), count(distinct (lat, lon)) filter (located), count(distinct region),
            count(distinct event_date)
        from (
            select *, unnest(['category', 'group', 'all']) as scope,
                unnest([category, category_group, 'all']) as scope_name
            from records where category is not null
        )
        group by all""",
    )
    actual = collect_sorted_rows(estimate_distinct_coverage(records))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimates, exact_counts in zip(actual, expected):
        assert estimates[3:] == pytest.approx(exact_counts[3:], rel=0.05)


def test_date_quantiles(records, folder):
    dates = defaultdict(list)
    for category, date in select(
        folder, "category, event_date from records where event_date is not null"
    ):
        dates[category].append(date)
    dates.pop(None, None)
    actual = collect_sorted_rows(estimate_date_quantiles(records))
    assert [row[:3] for row in actual] == [
        (name, percentile, len(dates[name]))
        for name in dates
        for percentile in PERCENTILES
    ]
    for category, percentile, count, quantile in actual:
        assert quantile in dates[category]
        assert (
            100 * sum(date < quantile for date in dates[category])
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(date <= quantile for date in dates[category])
            >= (percentile - 0.5) * count
        )


def test_heavy_hitter_cells(records, folder):
    located_rows = select(
        folder, "category, region from records where located and category is not null"
    )
    counts = Counter(located_rows)
    totals = Counter(category for category, _ in located_rows)
    expected = [
        (*key, totals[key[0]], count)
        for key, count in counts.items()
        if 200 * count >= totals[key[0]]
    ]
    result_df = find_heavy_hitter_cells(records)
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert set(result_df.inputFiles()) == set(
        records.inputFiles()
    ) and "Arrow" not in get_physical_plan(result_df)
