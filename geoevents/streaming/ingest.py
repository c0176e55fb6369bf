"""Streaming ingestion of source files, feed records and corrections into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.changes import corrections
from geoevents.operators.concurrency import run_concurrently
from geoevents.operators.scratch import materialize_with_metrics
from geoevents.plans import star
from geoevents.plans.records import (
    IDENTITY_COLUMNS,
    deduplicate_messages,
    with_coordinates,
)
from geoevents.quality.file_audit import QUARANTINE_TABLE
from geoevents.sources.json_files import list_empty_files, extract_records, parse_files
from geoevents.sources.store import Transaction, Snapshot, Store
from geoevents.sources.tables import FIELDS
from geoevents.streaming.sink import StreamJob

ARRIVED_RECORDS_TABLE = "arrived_records"
FEED_FACTS_TABLE = "fct_feed_events"
EVENT_CHANGES_TABLE = "event_changes"

_FILE_COLUMNS = ("file_id", "release_no", "path")


def load_files(files_df: DataFrame) -> StreamJob:
    """Build a job that appends records from valid files, with release and file ID, and quarantines malformed files."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        malformed_df = batch_df.filter("objects is null").select(
            *_FILE_COLUMNS, "content"
        )
        txn.append_all(
            {
                ARRIVED_RECORDS_TABLE: extract_records(
                    batch_df, "release_no", "file_id"
                ),
                QUARANTINE_TABLE: malformed_df,
            }
        )

    parsed_df = parse_files(files_df).selectExpr(
        *_FILE_COLUMNS, "objects", "if(objects is null, content, null) as content"
    )
    return StreamJob("source_files", parsed_df, process_batch)


def quarantine_empty_files(store: Store, landing_dir: str) -> None:
    """Quarantine zero-byte files. Spark produces no rows for them, so they never appear in a micro-batch."""
    new_files_df = list_empty_files(store.spark, landing_dir).join(
        store.table(QUARANTINE_TABLE), "path", "left_anti"
    )
    new_files_df, count = materialize_with_metrics(
        new_files_df.select(*_FILE_COLUMNS, "content"), F.count("*")
    )
    if count:
        with store.transaction() as txn:
            txn.append(QUARANTINE_TABLE, new_files_df)


def init_dimensions(store: Store, records_df: DataFrame) -> Snapshot:
    """Write the initial dimension tables from a release, for :func:`extend_star` to append to."""
    with store.transaction() as txn:
        txn.replace_all(star.dimensions(records_df))
    return txn


def extend_star(feed: DataFrame) -> StreamJob:
    """Build a job that appends one fact row per message.

    New dimension rows are committed in the same transaction to preserve referential integrity.
    """

    def append_new_dimension_rows(
        txn: Transaction, table_name: str, dimension_df: DataFrame
    ) -> None:
        # Semi join on the batch's keys first; a direct anti join would shuffle the large stored dimension.
        join_key = star.DIMENSION_KEYS[table_name]
        existing_keys_df = (
            txn[table_name].select(join_key).join(dimension_df, join_key, "left_semi")
        )
        txn.append(
            table_name, dimension_df.join(existing_keys_df, join_key, "left_anti")
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        writes = [
            partial(append_new_dimension_rows, txn, name, df)
            for name, df in star.dimensions(batch_df).items()
        ]
        run_concurrently(
            txn.spark,
            [
                *writes,
                partial(
                    txn.append,
                    FEED_FACTS_TABLE,
                    star.fct_events(batch_df, "message_id"),
                ),
            ],
        )

    return StreamJob("feed_to_star", deduplicate_messages(feed, *FIELDS), process_batch)


def track_corrections(corrections_df: DataFrame) -> StreamJob:
    """Build a job that appends each batch's latest correction per event.

    Batches do not read earlier ones; :func:`get_latest_event_states` deduplicates across batches. Deletes are retained
    so that an older upsert cannot restore a deleted event. Superseded corrections are dropped during compaction.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        states_df = with_coordinates(
            corrections.filter_accepted_corrections(batch_df)
        ).selectExpr(
            "correction_id",
            "issued_at",
            *IDENTITY_COLUMNS,
            "change_kind = 'delete' as deleted",
            "if(change_kind = 'delete', null, description) as description",
        )
        keep_latest = partial(corrections.latest, identity=IDENTITY_COLUMNS)
        writes = [
            partial(
                txn.append,
                EVENT_CHANGES_TABLE,
                keep_latest(states_df),
                condense=keep_latest,
            )
        ]
        run_concurrently(
            txn.spark, [*writes, partial(corrections.quarantine_others, txn, batch_df)]
        )

    return StreamJob("corrections", corrections_df, process_batch)


def get_latest_event_states(snapshot: Snapshot) -> DataFrame:
    """Return the latest correction for each corrected event."""
    return corrections.latest(snapshot[EVENT_CHANGES_TABLE], IDENTITY_COLUMNS)
