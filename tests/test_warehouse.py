"""Tests for warehouse surrogate keys, rebuilds, staging and SQL access."""

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, DataFrameWriter

from geoevents.dashboard import frames
from geoevents.dashboard.refresh import refresh_dashboard
from geoevents.plans import marts, star, tallies
from geoevents.quality.dictionary import build_data_dictionary
from geoevents.sources.store import Snapshot, Store
from geoevents.sources.tables import read_places
from geoevents.warehouse import queries, typed
from geoevents.warehouse.analyst_sql import NotReadOnly, run_sql
from geoevents.warehouse.build import build_marts, build_star, build_warehouse
from tests.support import frame, get_physical_plan, record, collect_sorted_rows

RECORDS = [
    *[record("tornadoes", 47, 8, "twin", "first", "2000-05-01")] * 5,
    *[record("tornadoes", "47.0", " 8 ", "twin", "second", "2003-05-09")] * 7,
    record("caves", "-0.0", 0, date="2024-01-07"),
    record(None, "None", 3, date="2000-13-45"),
]

# Synthetic data: missing and malformed values, boundary dates, and a date skipped by the Gregorian calendar reform.
EDGE_CASE_RECORDS = [
    *(record(category, date="2000-02-29") for category in (None, "", "caves", "Caves")),
    *(
        record(date=date)
        for date in (
            None,
            "",
            " 2000-02-29",
            "0999-12-31",
            "1000-01-01",
            "1582-10-10",
            "2100-12-31",
        )
    ),
    record(None, date="1977-07-07"),
    record("volcanoes", date="2001-02-29"),
    record("fireballs", None, date="2001-02-28"),
    record(None, None, None),
]


@pytest.fixture(scope="module")
def warehouse(spark) -> Snapshot:
    return build_warehouse(Store.temporary(spark), frame(spark, RECORDS))


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture every DataFrame the test writes to Parquet, including temporary tables, keyed by path."""

    def capture_write(
        writer: DataFrameWriter, path: str, original_write=DataFrameWriter.parquet
    ) -> None:
        dfs_by_path[path] = writer._df
        original_write(writer, path)

    dfs_by_path = {}
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return dfs_by_path


def test_event_ids_map_one_to_one_to_natural_keys(spark):
    natural_key_groups = [
        [
            record(latitude=47, description="a"),
            record(latitude=" 4.7e1 ", description="b"),
        ],
        [record(latitude="0"), record(latitude="-0.0")],
        [record(latitude=""), record(latitude="None"), record(latitude=None)],
        [record(longitude=None)],
        [record()],
        [record(name="")],
        [record(date="")],
        [record(date="2000")],
    ]
    rows = [
        {**row, "description": str(group_id)}
        for group_id, group in enumerate(natural_key_groups)
        for row in group
    ]
    key_group_pairs = set(
        collect_sorted_rows(
            star.fct_events(frame(spark, rows)), "event_id", "event_description"
        )
    )
    assert (
        len(key_group_pairs)
        == len({key for key, _ in key_group_pairs})
        == len(natural_key_groups)
    )


def test_yoy_change_uses_previous_year_with_records(warehouse):
    trends = collect_sorted_rows(
        warehouse["time_trends"], "year", "season", "event_count", "yoy_change_pct"
    )
    assert trends == [
        (2000, "spring", 5, None),
        (2003, "spring", 7, 40.0),
        (2024, "winter", 1, None),
    ]


@pytest.mark.usefixtures("spread_out")
def test_marts_from_star_schema_match_marts_from_raw_records(
    spark, store, awkward_tables
):
    records_df = read_places(spark, awkward_tables)
    snapshot = build_warehouse(store, records_df)
    for mart in (marts.region_profile, marts.region_comparison, marts.geo_heatmap):
        assert collect_sorted_rows(snapshot[mart.__name__]) == collect_sorted_rows(
            mart(tallies.to_cell_counts(records_df))
        )
    assert collect_sorted_rows(snapshot["time_trends"]) == collect_sorted_rows(
        marts.time_trends(tallies.to_month_counts(records_df))
    )


def test_build_scans_categories_and_dates_once(spark, store, written):
    snapshot = build_warehouse(store, frame(spark, RECORDS))
    input_file_sets = [set(df.inputFiles()) for df in written.values()]
    scan_counts = {
        name: sum(
            files.issuperset(snapshot[name].inputFiles()) for files in input_file_sets
        )
        for name in ("raw", "fct_events")
    }
    assert scan_counts == {"raw": 3, "fct_events": 1}


@pytest.mark.usefixtures("spread_out")
def test_build_writes_region_profile_without_reaggregating(spark, store, written):
    records_df = frame(
        spark, [*EDGE_CASE_RECORDS, *EDGE_CASE_RECORDS, record(latitude=1.1)]
    )
    actual_df = build_warehouse(store, records_df)["region_profile"]
    expected_df = marts.region_profile(tallies.to_cell_counts(records_df))
    assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )
    (profile_df,) = (df for path, df in written.items() if "/region_profile/" in path)
    assert "Exchange" not in get_physical_plan(profile_df)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_RECORDS * 2, [record()], []], ids=["odd", "undated", "empty"]
)
def test_full_build_matches_layer_by_layer_build(spark, store, rows):
    full_build = build_warehouse(Store.temporary(spark), frame(spark, rows))
    build_star(store, frame(spark, rows))
    for name, table in build_marts(store).items():
        assert (full_build[name].schema, collect_sorted_rows(full_build[name])) == (
            table.schema,
            collect_sorted_rows(table),
        ), name


def test_rebuild_replaces_every_table_with_stable_keys(spark, store, warehouse):
    build_warehouse(store, frame(spark, [record("volcanoes", date="1999-09-09")]))
    rebuilt = build_warehouse(store, frame(spark, RECORDS[::-1]).repartition(3))
    assert {name: collect_sorted_rows(rebuilt[name]) for name in rebuilt} == {
        name: collect_sorted_rows(warehouse[name]) for name in warehouse
    }


def test_build_aborts_on_first_failure(spark, store):
    completed_layers = []

    def fail_after_fact_layer(layer: str) -> None:
        completed_layers.append(layer)
        if layer == "fact":
            raise OSError("disk full")

    with pytest.raises(OSError):
        build_warehouse(store, frame(spark, RECORDS), fail_after_fact_layer)
    assert completed_layers == ["raw", "dimensions", "fact"] and not store.snapshot()


def test_staging_loaded_at_is_constant_across_reads(spark, awkward_tables):
    load_times_df = (
        queries.stg_places(spark, awkward_tables).select("loaded_at").distinct()
    )
    assert len(collect_sorted_rows(load_times_df)) == 1 and collect_sorted_rows(
        load_times_df
    ) == collect_sorted_rows(spark.sql("select distinct loaded_at from stg"))


def test_quarantines_invalid_values_but_not_missing_values(spark, store):
    rows = [
        record(name="fine"),
        record(name="absent", latitude="None", date=""),
        record(name="both", latitude="12.5N", date="2001-02-29"),
        record(name="beside a gap", latitude="", longitude="nan"),
    ]
    quarantine_df = typed.publish_typed_records(store, frame(spark, rows))[
        typed.QUARANTINE
    ]
    assert collect_sorted_rows(quarantine_df, "name", "latitude", "reason") == [
        ("beside a gap", "", "longitude unusable"),
        ("both", "12.5N", "latitude unusable, date impossible"),
    ]


def test_run_sql_accepts_parameters_comments_and_trailing_semicolon(warehouse):
    query = "-- busy cells\nwith busy as (select * from region_comparison where total_count > :least) table busy;\n"
    assert collect_sorted_rows(
        run_sql(warehouse, query, {"least": 1}), "region", "risk_index"
    ) == [("47:8", 100.0)]


@pytest.mark.parametrize(
    "text",
    [
        "drop view fct_events",
        "insert into dim_date table dim_date",
        "with copy as (table dim_date) insert overwrite dim_date table copy",
        "set spark.sql.ansi.enabled = false",
        "from dim_date insert into dim_date select *",
        "execute immediate 'drop view stg'",
        "select 1; drop view stg",
    ],
)
def test_run_sql_rejects_mutating_statements(warehouse, text):
    with pytest.raises((ParseException, NotReadOnly)):
        run_sql(warehouse, text)


def test_run_sql_supports_show_describe_and_explain(warehouse):
    assert {("stg",), ("fct_events",)} <= set(
        collect_sorted_rows(run_sql(warehouse, "show tables"), "tableName")
    )
    assert ("event_name", "string", "The record's name.") in collect_sorted_rows(
        run_sql(warehouse, "describe fct_events")
    )
    assert ("season",) in collect_sorted_rows(
        run_sql(warehouse, "show columns in dim_date")
    )
    assert (
        "Physical Plan"
        in run_sql(warehouse, "explain select * from dim_date").first().plan
    )
    assert collect_sorted_rows(
        run_sql(warehouse, "select count(*) from fct_events; -- all")
    ) == [(14,)]


def test_staging_view_is_scoped_to_queried_warehouse(spark, warehouse, store):
    other_warehouse = build_warehouse(store, frame(spark, RECORDS[:2]))
    assert [
        run_sql(snapshot, "table stg").count()
        for snapshot in (warehouse, other_warehouse, warehouse)
    ] == [14, 2, 14]
    with pytest.raises(AnalysisException, match="stg"):
        run_sql(build_star(Store.temporary(spark), frame(spark, RECORDS)), "table stg")


def test_data_dictionary_describes_every_column(warehouse):
    entries = {
        (row.table_name, row.column_name): row
        for row in build_data_dictionary(warehouse).collect()
    }
    assert (
        len(entries)
        == len({(row.table_name, row.column_description) for row in entries.values()})
        == 54
    )
    assert sum(len(row.tests) for row in entries.values()) == 16
    checked_columns = (
        "layer",
        "materialized",
        "data_type",
        "tests",
        "row_count",
        "null_count",
    )
    assert [entries["stg", "category"][name] for name in checked_columns] == [
        "stg",
        "view",
        "string",
        ["not_null"],
        14,
        1,
    ]
    assert [
        entries["time_trends", "yoy_change_pct"][name] for name in checked_columns
    ] == ["marts", "table", "double", [], 3, 2]


def test_dashboard_filters_select_one_value_or_all(warehouse):
    heatmap_df = warehouse["geo_heatmap"]
    trends_df = warehouse["time_trends"]
    assert collect_sorted_rows(
        frames.build_map_points(heatmap_df, frames.ALL_GROUPS)
    ) == collect_sorted_rows(heatmap_df)
    assert collect_sorted_rows(frames.build_map_points(heatmap_df, "landmark")) == [
        ("0:0", 0.0, 0.0, "landmark", 1)
    ]
    assert collect_sorted_rows(
        frames.annual_volume(frames.filter_trends_by_category(trends_df, "caves"))
    ) == [("caves", 2024, "landmark", 1)]
    assert (
        frames.annual_volume(frames.filter_trends_by_category(trends_df)).count() == 3
    )


def test_dashboard_refresh_overwrites_previous_tables(warehouse, store):
    for _ in range(2):
        dashboard = refresh_dashboard(warehouse, store)
    assert (
        len(dashboard) == 9
        and dashboard.marks["warehouse_version"] == warehouse.version
    )
    assert collect_sorted_rows(dashboard["groups"]) == [
        (1, "hazard", 12),
        (2, "landmark", 1),
    ]


def test_fact_table_is_built_without_a_shuffle(spark, sample_tables):
    assert "Exchange" not in get_physical_plan(
        star.fct_events(read_places(spark, sample_tables))
    )


def test_mart_reads_three_columns_and_shuffles_once(spark, sample_tables):
    plan = get_physical_plan(
        marts.region_comparison(
            tallies.to_cell_counts(read_places(spark, sample_tables))
        )
    )
    assert "struct<category:string,latitude:string,longitude:string>" in plan
    assert (
        "PushedFilters: [IsNotNull(category)]" in plan and plan.count("Exchange") == 1
    )
