"""Streaming metrics and alerts for the feed.

Messages can arrive arbitrarily late and more than once, but each must be counted exactly once.
A watermark would drop late data, so these jobs set none and keep every message ID in state.
They should use the RocksDB state store, which :func:`geoevents.session.build_session` configures.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    unix_micros,
    when,
)

from geoevents.functions.categories import HAZARDS, category_group
from geoevents.functions.grid import CELL, cell_label
from geoevents.functions.periods import utc_day, utc_hour
from geoevents.functions.sphere import point_in_space
from geoevents.insurance.sites import HAZARD_RADIUS_KM
from geoevents.operators.joins import join_lookup
from geoevents.operators.projection import sum_columns
from geoevents.operators.radius_totals import ProbeIndex
from geoevents.operators.scratch import materialize
from geoevents.plans import marts, tallies
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    categorise_records,
    deduplicate_messages,
    assign_cells,
    has_coordinates,
    on_globe,
    build_location_probes,
    with_coordinates,
)
from geoevents.sources.store import Transaction
from geoevents.streaming.sink import StreamJob

HEATMAP_TABLE = "live_heatmap"
INTAKE_TABLE = "hourly_intake"
ALERTS_TABLE = "site_alerts"
SESSIONS_TABLE = "report_runs"

MIN_BURST_MESSAGES = 3

_SESSION_COUNT_COLUMNS = ("message_count", "hazard_count", "anomaly_count")


def live_heatmap(feed: DataFrame) -> StreamJob:
    """Build a job that maintains the heat map mart by applying its batch definition to the stream."""
    heatmap_df = marts.geo_heatmap(
        tallies.to_cell_counts(
            deduplicate_messages(feed, "category", *LOCATION_COLUMNS)
        )
    )
    return StreamJob(
        HEATMAP_TABLE,
        heatmap_df,
        lambda txn, df: txn.upsert(HEATMAP_TABLE, df, ["geo_hash", "category_group"]),
    )


def hourly_intake(feed: DataFrame) -> StreamJob:
    """Build a job that maintains message counts per hour and category group.

    It also counts messages that arrived over an hour late and messages without coordinates.
    """
    key_columns = ["hour_start", "category_group"]
    category = col("category")
    hourly_df = (
        with_coordinates(
            deduplicate_messages(
                feed, "reported_at", "received_at", "category", *LOCATION_COLUMNS
            )
        )
        .withColumn("hour_start", utc_hour(_message_time()))
        .withColumn("category_group", when(category.isNotNull(), category_group()))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("message_count"),
            count_if(_gap_exceeds_hour(col("reported_at"), col("received_at"))).alias(
                "late_count"
            ),
            count_if(~has_coordinates()).alias("unlocated_count"),
        )
    )
    return StreamJob(
        INTAKE_TABLE,
        hourly_df,
        lambda txn, df: txn.upsert(INTAKE_TABLE, df, key_columns),
    )


def site_alerts(
    feed: DataFrame, sites: DataFrame, radius_km: float = HAZARD_RADIUS_KM
) -> StreamJob:
    """Build a job that maintains one alert per site and day with hazards reported within ``radius_km``."""
    key_columns = ["site_id", "alert_date"]
    valid_sites_df = materialize(on_globe(sites).select("site_id", *LOCATION_COLUMNS))
    probe_index = ProbeIndex(
        build_location_probes(valid_sites_df), radius_km, ["alert_date"]
    )

    def aggregate_alerts(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy(*key_columns).agg(
            *sum_columns("message_count"), F.min("nearest_km").alias("nearest_km")
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        location_counts_df = batch_df.groupBy("alert_date", *LOCATION_COLUMNS).agg(
            count("*").alias("message_count")
        )
        points_df = location_counts_df.select(
            "alert_date", "message_count", point_in_space().alias("point")
        )
        nearby_df = probe_index.totals(points_df, {"message_count": F.sum})
        alerts_df = join_lookup(
            valid_sites_df, nearby_df, LOCATION_COLUMNS, "inner"
        ).select(*key_columns, "message_count", "nearest_km")
        txn.fold(
            ALERTS_TABLE,
            materialize(alerts_df),
            ["alert_date", "site_id"],
            aggregate_alerts,
        )

    hazards_df = on_globe(categorise_records(feed, HAZARDS)).withColumn(
        "alert_date", utc_day(_message_time())
    )
    return StreamJob(
        ALERTS_TABLE,
        deduplicate_messages(hazards_df, "alert_date", *LOCATION_COLUMNS),
        process_batch,
    )


def report_runs(feed: DataFrame) -> StreamJob:
    """Build a job that sessionizes each cell's messages, starting a new session after a gap of over an hour.

    A late message may merge two stored sessions. Messages in the same clock hour always share a session and
    are pre-aggregated, so even a hot cell contributes only one row per hour to the window that merges sessions.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        hourly_df = _aggregate_hourly_sessions(batch_df)
        if SESSIONS_TABLE in txn:
            open_sessions_df = materialize(
                _find_open_sessions(hourly_df, txn[SESSIONS_TABLE])
            )
            txn.merge(
                SESSIONS_TABLE,
                _merge_sessions(open_sessions_df.unionByName(hourly_df)),
                open_sessions_df,
                ["last_at", *CELL],
            )
        else:
            txn.replace(SESSIONS_TABLE, _merge_sessions(hourly_df))

    reports_df = assign_cells(
        categorise_records(feed.filter("reported_at is not null"))
    )
    return StreamJob(
        SESSIONS_TABLE,
        deduplicate_messages(reports_df, "reported_at", "category_group", *CELL),
        process_batch,
    )


def filter_bursts(
    sessions_df: DataFrame, min_messages: int = MIN_BURST_MESSAGES
) -> DataFrame:
    """Return the sessions with at least ``min_messages`` messages."""
    bursts_df = sessions_df.filter(col("message_count") >= min_messages)
    return bursts_df.select(
        cell_label().alias("region"), "first_at", "last_at", *_SESSION_COUNT_COLUMNS
    )


def _aggregate_hourly_sessions(messages_df: DataFrame) -> DataFrame:
    group = col("category_group")
    return (
        messages_df.groupBy(*CELL, utc_hour(col("reported_at")).alias("hour"))
        .agg(
            F.min("reported_at").alias("first_at"),
            F.max("reported_at").alias("last_at"),
            count("*").alias("message_count"),
            *(
                count_if(group == name).alias(f"{name}_count")
                for name in ("hazard", "anomaly")
            ),
        )
        .drop("hour")
    )


def _find_open_sessions(new_sessions_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the stored sessions that end late enough to be extended by a new session in the same cell."""
    earliest_df = new_sessions_df.groupBy(*CELL).agg(
        F.min("first_at").alias("earliest")
    )
    recent_df = stored_df.filter(
        col("last_at")
        >= new_sessions_df.select(F.min("first_at") - expr("interval 1 hour")).scalar()
    )
    open_sessions_df = join_lookup(recent_df, earliest_df, CELL, "inner").filter(
        ~_gap_exceeds_hour(col("last_at"), col("earliest"))
    )
    return open_sessions_df.drop("earliest")


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    cell_window = Window.partitionBy(*CELL).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_pause", _gap_exceeds_hour(max_previous_end, col("first_at"))
        )
        .withColumn("run", count_if("after_pause").over(cell_window))
        .groupBy(*CELL, "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_columns(*_SESSION_COUNT_COLUMNS),
        )
        .drop("run")
    )


def _message_time() -> Column:
    return coalesce("reported_at", "received_at")


def _gap_exceeds_hour(earlier: Column, later: Column) -> Column:
    return unix_micros(later) - unix_micros(earlier) > 3_600_000_000
