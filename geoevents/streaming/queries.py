"""Streaming jobs over a directory of input tables. Each replays a table in micro-batches and returns the stored result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from geoevents.plans.records import has_coordinates, with_coordinates
from geoevents.plans.star import join_dimensions
from geoevents.sources.json_files import list_files, stream_files
from geoevents.sources.replay import (
    compute_files_per_batch,
    land_source_files,
    replay_table,
    estimate_state_partitions,
)
from geoevents.sources.store import Snapshot, Store
from geoevents.sources.tables import read_places, read_table
from geoevents.streaming import ingest, monitors
from geoevents.streaming.sink import StreamJob


def stream_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each JSON file exactly once, quarantine malformed files, and count records per release and category."""
    store = Store.temporary(spark)
    landing_dir = land_source_files(spark, data_dir)
    files_df = stream_files(
        spark, landing_dir, compute_files_per_batch(list_files(spark, landing_dir))
    )
    records_df = ingest.load_files(files_df).catch_up(store)[
        ingest.ARRIVED_RECORDS_TABLE
    ]
    ingest.quarantine_empty_files(store, landing_dir)
    return (
        with_coordinates(records_df)
        .groupBy("release_no", "category")
        .agg(
            count("*").alias("record_count"),
            count_if(has_coordinates()).alias("located_count"),
            count_distinct("file_id").alias("file_count"),
        )
    )


def stream_feed_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming records to the star schema and return the facts joined to the updated dimensions."""
    store = Store.temporary(spark)
    initial_snapshot = ingest.init_dimensions(store, read_places(spark, data_dir))
    final_snapshot = _replay_feed(data_dir, ingest.extend_star, store)
    known_locations_df = initial_snapshot["dim_location"].selectExpr(
        "location_id", "true as was_known"
    )
    locations_df = final_snapshot["dim_location"].join(
        known_locations_df, "location_id", "left"
    )
    return join_dimensions(
        final_snapshot[ingest.FEED_FACTS_TABLE],
        {**final_snapshot, "dim_location": locations_df},
    ).selectExpr(
        "message_id",
        "event_name",
        "category_name",
        "category_group",
        "geo_hash",
        "full_date",
        "location_id is not null and was_known is null as new_location",
    )


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each corrected event from out-of-order upserts and deletes."""
    job = ingest.track_corrections(replay_table(spark, data_dir, "place_corrections"))
    return ingest.get_latest_event_states(job.catch_up(Store.temporary(spark)))


def stream_geo_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live heat map of incoming records per cell and category group."""
    return _replay_feed(data_dir, monitors.live_heatmap, Store.temporary(spark))[
        monitors.HEATMAP_TABLE
    ]


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed per hour and category group: volume, late arrivals and records without coordinates."""
    return _replay_feed(data_dir, monitors.hourly_intake, Store.temporary(spark))[
        monitors.INTAKE_TABLE
    ]


def stream_site_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per site and day when incoming hazard reports are within 20 km of the site."""
    job_factory = partial(
        monitors.site_alerts, sites=read_table(spark, data_dir, "assessed_sites")
    )
    return _replay_feed(data_dir, job_factory, Store.temporary(spark))[
        monitors.ALERTS_TABLE
    ]


def stream_report_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect report bursts per cell: sessions of at least three messages with no gap longer than an hour."""
    return monitors.filter_bursts(
        _replay_feed(data_dir, monitors.report_runs, Store.temporary(spark))[
            monitors.SESSIONS_TABLE
        ]
    )


def _replay_feed(
    data_dir: str, job_factory: Callable[[DataFrame], StreamJob], store: Store
) -> Snapshot:
    job = job_factory(replay_table(store.spark, data_dir, "place_feed"))
    return job.catch_up(
        store, estimate_state_partitions(store.spark, data_dir, "place_feed")
    )
