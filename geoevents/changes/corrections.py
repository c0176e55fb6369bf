"""Upserts and deletes that match records by natural key and may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from geoevents.functions.keys import event_key
from geoevents.functions.parsing import coordinate_value_sql
from geoevents.operators.concurrency import run_concurrently
from geoevents.operators.ordering import with_running_total_and_lead, top_n_per_group
from geoevents.operators.scratch import materialize, scratch_scope
from geoevents.plans.records import IDENTITY_COLUMNS, LOCATION_COLUMNS, with_coordinates
from geoevents.sources.store import Transaction, Snapshot, Store
from geoevents.sources.tables import FIELDS
from geoevents.warehouse.staging import RAW

QUARANTINE_TABLE = "rejected_corrections"

# The latest correction takes precedence, with correction_id as the tie-breaker.
_SEQUENCE_COLUMNS = ("issued_at", "correction_id")


def filter_accepted_corrections(corrections: DataFrame) -> DataFrame:
    """Return only the upserts and deletes."""
    return corrections.filter(_is_accepted())


def quarantine_others(draft: Transaction, corrections: DataFrame) -> None:
    """Quarantine corrections that are neither upserts nor deletes, deduplicating redelivered rows."""
    rejected_df = corrections.filter(~coalesce(_is_accepted(), lit(False)))
    draft.fold(
        QUARANTINE_TABLE, rejected_df, ["correction_id"], lambda df: df.distinct()
    )


def latest(corrections: DataFrame, identity: Sequence[Column | str]) -> DataFrame:
    """Return the latest correction for each ``identity`` key."""
    return top_n_per_group(
        corrections, identity, [desc(name) for name in _SEQUENCE_COLUMNS], 1
    ).drop("position")


def merge_corrections(store: Store, corrections: DataFrame) -> Snapshot:
    """Merge the latest correction for each natural key into the raw table in a single commit.

    All records matching a corrected key are deleted, and an upsert replaces them with one row. Only
    the latest corrections are written; existing data files are not rewritten.
    """
    key_exprs = [
        coordinate_value_sql(name) if name in LOCATION_COLUMNS else name
        for name in IDENTITY_COLUMNS
    ]

    def merge_latest() -> None:
        latest_df = materialize(
            latest(
                filter_accepted_corrections(corrections),
                [F.expr(expr) for expr in key_exprs],
            )
        )
        txn.merge(
            RAW,
            latest_df.filter("change_kind = 'upsert'").select(*FIELDS),
            latest_df.select(*IDENTITY_COLUMNS),
            key_exprs,
        )

    with store.transaction() as txn, scratch_scope(store.spark):
        run_concurrently(
            store.spark, [merge_latest, lambda: quarantine_others(txn, corrections)]
        )
    return txn


def build_version_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per upsert with its version, validity period and closing change kind."""
    changes_df = with_coordinates(
        filter_accepted_corrections(corrections).distinct()
    ).withColumn("event_id", event_key())
    is_upsert = col("change_kind") == "upsert"
    change_struct = struct("issued_at", "change_kind")
    sequenced_df = with_running_total_and_lead(
        changes_df,
        "event_id",
        _SEQUENCE_COLUMNS,
        tally=is_upsert.cast("int"),
        carried=change_struct,
    )
    return sequenced_df.filter(is_upsert).selectExpr(
        "correction_id",
        *IDENTITY_COLUMNS,
        "description",
        "int(running_total) as version_no",
        "issued_at as valid_from",
        "following.issued_at as valid_to",
        "following.change_kind as ended_by",
    )


def _is_accepted() -> Column:
    return col("change_kind").isin("upsert", "delete")
