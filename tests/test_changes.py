"""Tests that incremental jobs are idempotent and match a full rebuild."""

import re

import pytest

from geoevents.changes import corrections, incremental, queries, regrouping, releases
from geoevents.plain_sql import get_query_sql
from geoevents.plans import marts, star, tallies
from geoevents.sources.tables import FIELDS, read_places, read_table
from geoevents.warehouse.build import build_warehouse
from tests.support import (
    assert_matches_sql,
    frame,
    get_physical_plan,
    record,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def test_merge_corrections_is_idempotent_on_multi_file_table(
    spark, store, awkward_tables
):
    store.publish("raw", read_places(spark, awkward_tables).repartition(12))
    corrections_df = read_table(spark, awkward_tables, "place_corrections")
    invalid_df = corrections_df.filter(
        "change_kind is null or change_kind = 'UPSERT'"
    ).distinct()
    for _ in range(2):
        snapshot = corrections.merge_corrections(store, corrections_df)
        assert_matches_sql(
            snapshot["raw"], awkward_tables, get_query_sql(queries.merge_corrections)
        )
        assert collect_sorted_rows(
            snapshot[corrections.QUARANTINE_TABLE]
        ) == collect_sorted_rows(invalid_df)


def test_merge_parses_coordinates_before_sorting(spark, store):
    store.publish(
        "raw",
        frame(
            spark,
            [record(latitude=text) for text in ("1.50", " 15e-1", "-0.0", "nan", "2")],
        ),
    )
    deletions = [
        record(latitude=text, correction_id=len(text), change_kind="delete")
        for text in ("1.5", "0", "")
    ]
    snapshot = corrections.merge_corrections(
        store, frame(spark, deletions, "place_corrections")
    )
    for df in (snapshot["raw"], snapshot._layers("raw").merged(above_others=False)):
        sort_nodes = re.findall(r"Sort \[.*", get_physical_plan(df))
        assert sort_nodes and not any("RLIKE" in node for node in sort_nodes)
        assert collect_sorted_rows(df) == [("caves", "2", "1", None, None, None)]


def test_extend_dim_location_preserves_surrogate_keys(spark, store):
    dim_df = store.publish(
        "dim_location",
        star.dim_location(frame(spark, [record(latitude=1), record(latitude=2)])),
    )
    old_keys = dict(collect_sorted_rows(dim_df, "latitude", "location_id"))
    release_df = frame(
        spark, [record(latitude="2.0"), record(latitude=3), record(latitude=3)]
    )
    report_df = releases.extend_dim_location(store, release_df)
    assert collect_sorted_rows(report_df, "latitude", "status", "old_location_id") == [
        (1.0, "retired", old_keys[1.0]),
        (2.0, "kept", old_keys[2.0]),
        (3.0, "new", None),
    ]
    assert report_df.filter("old_location_id != location_id").isEmpty()
    assert (
        releases.extend_dim_location(store, release_df)
        .filter("status = 'new'")
        .isEmpty()
    )
    assert collect_sorted_rows(store.table("dim_location")) == collect_sorted_rows(
        report_df, *dim_df.columns
    )


def test_replayed_batches_are_not_double_counted(spark, store, awkward_tables):
    feed_df = read_table(spark, awkward_tables, "place_feed")
    incremental.init_region_comparison(store, read_places(spark, awkward_tables))
    first, second, third, last = incremental.compute_batch_end_times(feed_df, 4)
    for batch_end in (first, second, second, first, third, last, last):
        incremental.update_region_comparison(store, feed_df, batch_end)
    expected_sql = get_query_sql(queries.incremental_region_comparison)
    assert_matches_sql(
        store.table(incremental.COMPARISON_MART), awkward_tables, expected_sql
    )
    assert store.snapshot().version == 5


def test_restated_trends_match_full_rebuild(spark, store, awkward_tables):
    places_df = read_places(spark, awkward_tables)
    feed_df = read_table(spark, awkward_tables, "place_feed")
    incremental.init_time_trends(store, places_df)
    for batch_end in incremental.compute_batch_end_times(feed_df, 2):
        incremental.restate_time_trends(store, feed_df, batch_end)
    assert incremental.restate_time_trends(store, feed_df, batch_end).isEmpty()
    combined_df = places_df.unionByName(feed_df.distinct().select(*FIELDS))
    assert collect_sorted_rows(
        store.table(incremental.TRENDS_MART)
    ) == collect_sorted_rows(marts.time_trends(tallies.to_month_counts(combined_df)))


def test_regrouping_rebuilds_only_dependent_tables(spark, store):
    before = build_warehouse(
        store,
        frame(
            spark, [record("sinkholes", date="2000-01-01")] * 6 + [record("caves")] * 4
        ),
    )
    after = regrouping.reassign_category_groups(
        store, {"sinkholes": "hazard", "absent": "anomaly"}
    )
    assert collect_sorted_rows(regrouping.find_changed_regions(before, after)) == [
        ("1:1", 10, 0.0, 60.0, 40.0, 40.0, "Low Risk (<20%)", "High Risk (>50%)")
    ]
    unchanged_tables = {
        name for name in before if before[name].inputFiles() == after[name].inputFiles()
    }
    assert unchanged_tables == {"raw", "fct_events", "dim_location", "dim_date"}
