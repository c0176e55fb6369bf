"""Tests that streaming jobs process each input exactly once across failures and restarts."""

import dataclasses
import itertools
import os
import time
from contextlib import contextmanager
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from geoevents.plain_sql import get_query_sql
from geoevents.plans import star
from geoevents.quality.file_audit import QUARANTINE_TABLE
from geoevents.sources.json_files import stream_files
from geoevents.sources.replay import replay_table, stream_table
from geoevents.sources.store import Snapshot, Store
from geoevents.sources.tables import FIELDS, read_places, read_table
from geoevents.streaming import ingest, monitors, queries
from geoevents.streaming.sink import StreamJob
from tests.awkward import START
from tests.support import arrow_table, assert_matches_sql, record, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spread_out")


class FailAfterCommitStore(Store):
    """Store that fails after committing a batch but before Spark checkpoints it as complete."""

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            yield txn
        raise OSError("connection lost")


def run_with_injected_failures(job: StreamJob, store: Store) -> Snapshot:
    """Fail the job after the first batch commits and again during the second, then run it to completion."""

    def apply_and_fail(txn, batch_df) -> None:
        job.apply(txn, batch_df)
        raise OSError("disk full")

    initial_version = store.snapshot().version
    with pytest.raises(StreamingQueryException, match="connection lost"):
        job.catch_up(FailAfterCommitStore(store.spark, store.root))
    with pytest.raises(StreamingQueryException, match="disk full"):
        dataclasses.replace(job, apply=apply_and_fail).catch_up(store)
    assert store.snapshot().version == initial_version + 1
    final_snapshot = job.catch_up(store)
    assert final_snapshot.version == initial_version + 3
    return final_snapshot


@pytest.fixture
def feed(spark, awkward_tables):
    return replay_table(spark, awkward_tables, "place_feed")


def test_burst_detection_recovers_from_failures(feed, store, awkward_tables):
    snapshot = run_with_injected_failures(monitors.report_runs(feed), store)
    assert_matches_sql(
        monitors.filter_bursts(snapshot[monitors.SESSIONS_TABLE]),
        awkward_tables,
        get_query_sql(queries.stream_report_bursts),
    )


def test_hourly_intake_recovers_from_failures(feed, store, awkward_tables):
    snapshot = run_with_injected_failures(monitors.hourly_intake(feed), store)
    assert_matches_sql(
        snapshot[monitors.INTAKE_TABLE],
        awkward_tables,
        get_query_sql(queries.stream_hourly_intake),
    )


def test_site_alerts_recover_from_failures(spark, feed, store, awkward_tables):
    job = monitors.site_alerts(
        feed, read_table(spark, awkward_tables, "assessed_sites")
    )
    snapshot = run_with_injected_failures(job, store)
    assert_matches_sql(
        snapshot[monitors.ALERTS_TABLE],
        awkward_tables,
        get_query_sql(queries.stream_site_alerts),
    )


def test_event_states_recover_from_failures(spark, store, awkward_tables):
    job = ingest.track_corrections(
        replay_table(spark, awkward_tables, "place_corrections")
    )
    snapshot = run_with_injected_failures(job, store)
    assert_matches_sql(
        ingest.get_latest_event_states(snapshot),
        awkward_tables,
        get_query_sql(queries.stream_apply_corrections),
    )


def test_star_schema_has_referential_integrity_in_every_version(
    spark, feed, store, awkward_tables
):
    records_df = read_places(spark, awkward_tables)
    ingest.init_dimensions(store, records_df)
    final_snapshot = run_with_injected_failures(ingest.extend_star(feed), store)
    for version, (name, key) in itertools.product(
        range(2, final_snapshot.version + 1), star.DIMENSION_KEYS.items()
    ):
        snapshot = store.snapshot(version)
        assert (
            snapshot[ingest.FEED_FACTS_TABLE]
            .dropna(subset=key)
            .join(snapshot[name], key, "left_anti")
            .isEmpty()
        )

    messages_df = read_table(spark, awkward_tables, "place_feed").distinct()
    assert collect_sorted_rows(
        final_snapshot[ingest.FEED_FACTS_TABLE], "message_id"
    ) == collect_sorted_rows(messages_df, "message_id")
    for name, expected_df in star.dimensions(
        records_df.unionByName(messages_df.select(*FIELDS))
    ).items():
        assert collect_sorted_rows(final_snapshot[name]) == collect_sorted_rows(
            expected_df
        )


def test_late_message_merges_two_stored_bursts(spark, store, tmp_path):
    def ingest_and_collect_bursts(file_stem: str, *minutes: int) -> list[tuple]:
        rows = [
            record(message_id=minute, reported_at=START + timedelta(minutes=minute))
            for minute in minutes
        ]
        pq.write_table(
            arrow_table(rows, "place_feed"), input_dir / f"{file_stem}.parquet"
        )
        job = monitors.report_runs(
            stream_table(spark, str(input_dir), "place_feed", files_per_batch=1)
        )
        return collect_sorted_rows(
            monitors.filter_bursts(job.catch_up(store)[monitors.SESSIONS_TABLE]),
            "first_at",
            "message_count",
        )

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert ingest_and_collect_bursts("early", 0, 10, 20, 140, 150, 160) == [
        (START, 3),
        (START + timedelta(minutes=140), 3),
    ]
    assert ingest_and_collect_bursts("late", 80, 10) == [(START, 7)]


def test_files_are_loaded_or_quarantined_exactly_once_regardless_of_age(
    spark, store, tmp_path
):
    input_dir = tmp_path / "inbox"
    release_dir = input_dir / "release_no=4"
    release_dir.mkdir(parents=True)
    for new_files in ({1: "[{}]", 2: "[{", 3: ""}, {4: "[{}, {}]", 5: ""}, {}):
        for file_id, content in new_files.items():
            (release_dir / f"{file_id}.json").write_text(content)
            backdated_mtime = time.time() - file_id * 30 * 86400
            os.utime(
                release_dir / f"{file_id}.json", (backdated_mtime, backdated_mtime)
            )
        ingest.load_files(
            stream_files(spark, str(input_dir), files_per_batch=2)
        ).catch_up(store)
        ingest.quarantine_empty_files(store, str(input_dir))
    assert collect_sorted_rows(
        store.table(ingest.ARRIVED_RECORDS_TABLE), "release_no", "file_id"
    ) == [(4, 1), (4, 4), (4, 4)]
    assert collect_sorted_rows(store.table(QUARANTINE_TABLE), "file_id", "content") == [
        (2, "[{"),
        (3, ""),
        (5, ""),
    ]
