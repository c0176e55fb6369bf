"""Warehouse jobs over a directory of input tables. Each publishes to a temporary store and reads the result back."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from geoevents.operators.concurrency import run_concurrently
from geoevents.operators.projection import union_all
from geoevents.plans import marts, star, tallies
from geoevents.plans.records import with_coordinate_values
from geoevents.sources.replay import land_source_files
from geoevents.sources.store import Store
from geoevents.sources.tables import read_places, read_table
from geoevents.warehouse import analyst_sql, build, loading, summaries
from geoevents.warehouse.staging import RAW, STAGING, stage, with_staging
from geoevents.warehouse.typed import TYPED, publish_typed_records


class _SimulatedCrash(BaseException):
    """Simulates a process crash. Like ``SystemExit``, it bypasses cleanup in ``except Exception`` handlers."""


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid JSON release, build every layer, and return each table's row count."""
    landing_dir = land_source_files(spark, data_dir)
    output_dir = Store.temporary(spark).root
    warehouse = build.run_warehouse_pipeline(
        spark, landing_dir, output_dir, allow_empty=True
    )
    return summaries.count_table_rows(with_staging(warehouse))


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid JSON release into the raw table, and return its rows with parsed coordinates."""
    store = Store.temporary(spark)
    loading.load_latest_release(
        store, land_source_files(spark, data_dir), allow_empty=True
    )
    return with_coordinate_values(store.table(RAW))


def reload_with_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load releases in order. A release with an invalid file is rolled back, leaving the previous data readable."""
    return loading.load_each_release(
        Store.temporary(spark), land_source_files(spark, data_dir)
    )


def stg_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the raw records, with their load timestamp, as the staging view."""
    return analyst_sql.run_on_views(
        spark, {STAGING: stage(read_places(spark, data_dir))}, f"table {STAGING}"
    )


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates and dates without failing, and quarantine invalid records with a rejection reason."""
    return publish_typed_records(Store.temporary(spark), read_places(spark, data_dir))[
        TYPED
    ]


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension, with each category's group and authority."""
    return Store.temporary(spark).publish(
        "dim_category", star.dim_category(read_places(spark, data_dir))
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: distinct coordinate pairs and their cells."""
    return Store.temporary(spark).publish(
        "dim_location", star.dim_location(read_places(spark, data_dir))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the valid event dates."""
    return Store.temporary(spark).publish(
        "dim_date", star.dim_date(read_places(spark, data_dir))
    )


def fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table, and return its rows joined to their dimension attributes."""
    tables = build.build_star(Store.temporary(spark), read_places(spark, data_dir))
    facts = tables["fct_events"]
    enriched_facts = star.join_dimensions(facts, tables)
    return enriched_facts.select(
        *facts.columns, "category_name", "latitude", "longitude", "full_date"
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension and fact tables, and summarise them per category."""
    return summaries.summarize_star_schema(
        build.build_star(Store.temporary(spark), read_places(spark, data_dir))
    )


def mart_region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of record counts per cell and category."""
    mart = marts.region_profile(tallies.to_cell_counts(read_places(spark, data_dir)))
    return Store.temporary(spark).publish("region_profile", mart)


def mart_region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that compares cells by their hazards, landmarks and anomalies."""
    mart = marts.region_comparison(tallies.to_cell_counts(read_places(spark, data_dir)))
    return Store.temporary(spark).publish("region_comparison", mart)


def mart_geo_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap mart: record counts and mean coordinates per cell and category group."""
    mart = marts.geo_heatmap(tallies.to_cell_counts(read_places(spark, data_dir)))
    return Store.temporary(spark).publish("geo_heatmap", mart)


def mart_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of record counts per month and category, with year-over-year changes."""
    mart = marts.time_trends(tallies.to_month_counts(read_places(spark, data_dir)))
    return Store.temporary(spark).publish("time_trends", mart)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four marts from the star schema, and summarise them per category group."""
    store = Store.temporary(spark)
    build.build_star(store, read_places(spark, data_dir))
    return summaries.summarize_marts(build.build_marts(store))


def rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: return the totals visible to readers after an interrupted rebuild and after a rerun."""

    def crash_after_dimensions(layer: str) -> None:
        if layer == "dimensions":
            raise _SimulatedCrash

    def read_committed_totals(stage_name: str) -> DataFrame:
        return summaries.group_totals_by_layer(store.snapshot()).select(
            lit(stage_name).alias("stage"), "*"
        )

    store = Store.temporary(spark)
    current_records = read_places(spark, data_dir)
    build.build_warehouse(store, read_table(spark, data_dir, "prior_places"))
    with suppress(_SimulatedCrash):
        build.build_warehouse(
            store, current_records, after_layer=crash_after_dimensions
        )
    totals_after_crash = read_committed_totals("stopped")
    build.build_warehouse(store, current_records)
    return totals_after_crash.unionByName(read_committed_totals("restarted"))


def adhoc_sql_on_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and query it in SQL for event counts per source authority, quarter and weekday."""
    warehouse = build.build_warehouse(
        Store.temporary(spark), read_places(spark, data_dir)
    )
    return analyst_sql.run_sql(warehouse, analyst_sql.EVENTS_BY_AUTHORITY_AND_WEEKDAY)


def staging_sql_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date parse failures with SQL in the prior warehouse, the current one, and then the prior one again."""
    input_tables = {"prior": "prior_places", "current": "raw_places"}
    store_paths = {name: Store.temporary(spark).root for name in input_tables}

    def build_named_warehouse(name: str) -> None:
        build.build_warehouse(
            Store(spark, store_paths[name]),
            read_table(spark, data_dir, input_tables[name]),
        )

    def query_warehouse(query_no: int, name: str) -> DataFrame:
        result = analyst_sql.run_sql(
            Store(spark, store_paths[name]).snapshot(),
            analyst_sql.DATE_PARSE_FAILURES_SQL,
        )
        return result.select(
            lit(query_no).alias("ask_no"), lit(name).alias("warehouse"), "*"
        )

    run_concurrently(
        spark, [partial(build_named_warehouse, name) for name in input_tables]
    )
    return union_all(
        query_warehouse(query_no, name)
        for query_no, name in enumerate(("prior", "current", "prior"), 1)
    )
