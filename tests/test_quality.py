"""Test that data quality checks detect invalid warehouse data as well as pass valid data."""

import pytest

from geoevents.operators.projection import create_literal_df
from geoevents.operators.scratch import materialize
from geoevents.plans import star
from geoevents.quality.consistency import reconcile_layers, orphan_keys
from geoevents.quality.curation import QUARANTINE_TABLE, DataQualityError, build_curated
from geoevents.quality.declared import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_tests,
)
from geoevents.quality.profiles import find_suspect_locations
from geoevents.quality.repairs import (
    find_misspelled_categories,
    find_swapped_coordinates,
)
from geoevents.sources.tables import FIELDS
from geoevents.warehouse.build import build_warehouse
from tests.support import frame, get_physical_plan, record, collect_sorted_rows


def test_each_check_type_counts_its_violations(spark):
    tables = {
        "child": create_literal_df(
            spark, zip(["a", "a", "a", "b", "b", "", None, None]), "key string"
        ),
        "parent": create_literal_df(spark, zip(["a", None]), "key string"),
    }
    checks = [
        NotNull("child", "key"),
        Unique("child", "key"),
        AcceptedValues("child", "key", ("a", "b")),
        Relationship("child", "key", parent="parent"),
        Unique("parent", "key"),
    ]
    assert collect_sorted_rows(
        run_tests(tables, checks), "table_name", "test_name", "violations", "passed"
    ) == [
        ("child", "accepted_values", 1, False),
        ("child", "not_null", 2, False),
        ("child", "relationships", 3, False),
        ("child", "unique", 2, False),
        ("parent", "unique", 0, True),
    ]


def test_row_level_checks_push_down_violation_filters(spark, store):
    rows = [
        record(),
        *[record(None)] * 2,
        record(None, None),
        record("", ""),
        record("Caves", None),
    ]
    checks = [
        NotNull("stg", "category"),
        NotNull("stg", "latitude"),
        AcceptedValues("stg", "category", ("caves",)),
    ]
    for input_rows, expected_violations in ((rows, [3, 2, 2]), (rows[:1], [0, 0, 0])):
        report_df = run_tests(
            {"stg": store.publish("stg", frame(spark, input_rows))}, checks
        )
        assert [row.violations for row in report_df.collect()] == expected_violations
        assert "Or(IsNull(category),IsNull(latitude))" in get_physical_plan(report_df)
    assert (
        collect_sorted_rows(
            run_tests({"stg": frame(spark, [])}, checks), "violations", "passed"
        )
        == [(0, True)] * 3
    )


def test_reconciliation_detects_missing_mart_rows(spark, store):
    raw_df = frame(spark, [record("caves"), record("volcanoes"), record(None)])
    tables = dict(build_warehouse(store, raw_df))
    tables["geo_heatmap"] = tables["geo_heatmap"].filter("category_group = 'hazard'")
    assert collect_sorted_rows(
        reconcile_layers(raw_df, tables).filter("not balanced"), "mart"
    ) == [("geo_heatmap",)]


def test_release_has_no_orphan_keys_against_its_own_dimensions(spark):
    records_df = frame(
        spark, [record(date="2000-01-01"), record(None, "-0.0"), record("", "nan")]
    )
    assert (
        orphan_keys(records_df, star.dimensions(records_df))
        .filter("orphan_records > 0")
        .isEmpty()
    )


def test_suspect_hotspot_requires_one_percent_of_located_records(spark):
    rows = (
        [record(latitude=5)] * 11
        + [record(latitude=6)] * 10
        + [record(latitude=10 + n / 100) for n in range(1079)]
    )
    assert collect_sorted_rows(
        find_suspect_locations(frame(spark, rows)), "latitude", "reason"
    ) == [(5.0, "pile")]
    assert find_suspect_locations(frame(spark, [*rows, record(latitude=7)])).isEmpty()


def test_suggests_coordinate_swap_for_invalid_latitude_or_much_denser_swapped_cell(
    spark,
):
    swapped_rows = [record("caves", 120, 40)] * 2 + [
        record("caves", 90.1, 3),
        record("caves", 10, 50),
    ]
    other_rows = [record("caves", 50, 10)] * 10 + [record("caves", 60, 20)] * 9
    other_rows += [
        record("caves", *lat_lon)
        for lat_lon in [(20, 60), (90, 3), (181, 5), (120, 91), (None, 5)]
    ]
    assert collect_sorted_rows(
        find_swapped_coordinates(frame(spark, swapped_rows + other_rows))
    ) == [
        (10.0, 50.0, 1, "50:10", 10, 1, "busier_mirror"),
        (90.1, 3.0, 2, "3:90", 0, 1, "impossible_latitude"),
        (120.0, 40.0, 2, "40:120", 0, 2, "impossible_latitude"),
    ]


def test_suggests_category_within_edit_distance_two(spark):
    categories = [
        "UFO Sightings ",
        "tornados",
        "tornados",
        "vulcanos",
        "sinkholes",
        "caves",
        "",
        None,
    ]
    assert collect_sorted_rows(
        find_misspelled_categories(frame(spark, map(record, categories)))
    ) == [
        ("UFO Sightings ", 1, "ufo_sightings", 0),
        ("tornados", 2, "tornadoes", 1),
        ("vulcanos", 1, "volcanoes", 2),
    ]


def test_curated_warehouse_is_published_only_if_checks_pass(spark, store):
    rows = [
        record("caves", "1.0"),
        record("caves", 1),
        record("Caves", 95),
        record("caves", 95),
        record("caves", ""),
    ]
    curated = build_curated(
        store, frame(spark, [*rows, record("caves", 1, description="")])
    )
    assert collect_sorted_rows(curated["raw"], "latitude", "description") == [
        ("1", None),
        ("1", ""),
    ]
    assert collect_sorted_rows(curated[QUARANTINE_TABLE], "latitude", "reason") == [
        ("", "bad_location"),
        ("1.0", "copy"),
        ("95", "bad_category"),
        ("95", "bad_location"),
    ]
    with pytest.raises(DataQualityError, match="not_null on stg.name"):
        build_curated(store, frame(spark, rows[:1]), [NotNull("stg", "name")])
    assert store.snapshot().version == curated.version


@pytest.mark.usefixtures("spread_out")
def test_curation_deduplicates_only_valid_records(spark, store):
    # Synthetic records that differ only in null versus empty string, or in which field holds the text.
    text_pairs = [
        (None, None),
        (None, ""),
        ("", None),
        ("a", None),
        (None, "a"),
        ("a", "b"),
        ("a", ":b"),
        ("a:", "b"),
    ]
    unique_rows = [
        record("caves", "-0.0", 2, name, description)
        for name, description in text_pairs
    ]
    unique_rows += [record(date=""), record(date=None)]
    duplicate_rows = [record("caves", "0", "2.0"), *[unique_rows[-1]] * 3]
    invalid_by_reason = {
        "bad_category": record(None, None),
        "bad_location": record("caves", None),
    }
    rejected_by_reason = {"copy": duplicate_rows} | {
        reason: [row] * 2 for reason, row in invalid_by_reason.items()
    }
    curated = build_curated(
        store,
        frame(spark, sum(rejected_by_reason.values(), unique_rows)).repartition(3),
    )
    assert collect_sorted_rows(curated["raw"]) == collect_sorted_rows(
        frame(spark, unique_rows)
    )
    for reason, rows in rejected_by_reason.items():
        assert collect_sorted_rows(
            curated[QUARANTINE_TABLE].filter(f"reason = '{reason}'"), *FIELDS
        ) == collect_sorted_rows(frame(spark, rows))


def test_curation_materializes_no_extra_string_columns(spark, store, monkeypatch):
    def track_and_materialize(df):
        string_columns.update(name for name, dtype in df.dtypes if "string" in dtype)
        return materialize(df)

    string_columns = set()
    monkeypatch.setattr("geoevents.quality.curation.materialize", track_and_materialize)
    build_curated(store, frame(spark, [record()] * 2))
    assert string_columns == {*FIELDS, "flaw", "reason"}
