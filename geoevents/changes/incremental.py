"""Update marts incrementally from the feed, reading only the new messages and the mart itself.

Each mart's commit records a ``received_at`` high watermark. All deliveries of a message share the
same ``received_at``, so they land in the same batch and deduplication needs no state across
batches. A replayed batch is empty, and an interrupted job resumes from the watermark.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from geoevents.functions.risk import indices
from geoevents.operators.projection import sum_columns
from geoevents.operators.scratch import materialize, scratch_scope
from geoevents.plans import marts, tallies
from geoevents.plans.records import LOCATION_COLUMNS, deduplicate_messages
from geoevents.sources.store import Transaction, Snapshot, Store

COMPARISON_MART = "region_comparison"
TRENDS_MART = "time_trends"

_TREND_KEY = ["year", "month", "category_name"]
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def compute_batch_end_times(feed: DataFrame, num_batches: int) -> list[datetime]:
    """Split the feed's ``received_at`` range into equal intervals and return their end times."""
    min_micros, max_micros = feed.select(
        unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
    ).first()
    if min_micros is None:
        return []
    end_micros = {
        min_micros + (max_micros - min_micros) * i // num_batches
        for i in range(1, num_batches + 1)
    }
    return [_EPOCH + timedelta(microseconds=end) for end in sorted(end_micros)]


def init_region_comparison(store: Store, records: DataFrame) -> None:
    """Publish the initial comparison mart from a release, before any feed messages are applied."""
    mart_df = marts.region_comparison(tallies.to_cell_counts(records))
    _init_mart(
        store, COMPARISON_MART, mart_df.withColumn("added_count", lit(0).cast("bigint"))
    )


def update_region_comparison(
    store: Store, feed: DataFrame, batch_end: datetime
) -> None:
    """Apply the messages received after the watermark, up to and including ``batch_end``."""

    def aggregate_by_region(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("region").agg(
            *sum_columns(*tallies.GROUP_COUNT_COLUMNS, "added_count")
        )
        return totals_df.withColumns(indices()).select(df.columns)

    if _is_batch_applied(store.snapshot(), COMPARISON_MART, batch_end):
        return
    with store.transaction() as txn, scratch_scope(store.spark):
        messages_df = deduplicate_messages(
            _consume_batch(txn, COMPARISON_MART, feed, batch_end),
            "category",
            *LOCATION_COLUMNS,
        )
        increment_df = marts.region_comparison(
            tallies.to_cell_counts(messages_df)
        ).withColumn("added_count", col("total_count"))
        txn.fold(
            COMPARISON_MART, materialize(increment_df), ["region"], aggregate_by_region
        )


def init_time_trends(store: Store, records: DataFrame) -> None:
    """Publish the initial trends mart from a release."""
    _init_mart(store, TRENDS_MART, marts.time_trends(tallies.to_month_counts(records)))


def restate_time_trends(
    store: Store, feed: DataFrame, batch_end: datetime
) -> DataFrame:
    """Add new messages to the counts for their event month and return the restated rows.

    A late-arriving record also affects the year-over-year change of the next year with data for that
    month, so the changes are recomputed from the stored counts. Only changed rows are upserted.
    """
    with store.transaction() as txn:
        existing_df = txn[TRENDS_MART]
        late_counts_df = tallies.to_month_counts(
            deduplicate_messages(
                _consume_batch(txn, TRENDS_MART, feed, batch_end), "category", "date"
            )
        )
        old_values_df = existing_df.selectExpr(
            *_TREND_KEY, "event_count as old_count", "yoy_change_pct as old_change_pct"
        )
        restated_df = materialize(
            marts.time_trends(
                existing_df.select(late_counts_df.columns).unionByName(late_counts_df)
            )
            .join(old_values_df, _TREND_KEY, "left")
            .filter(
                "not (event_count <=> old_count and yoy_change_pct <=> old_change_pct)"
            )
        )
        txn.upsert(TRENDS_MART, restated_df.select(existing_df.columns), _TREND_KEY)
    return restated_df.selectExpr(
        *_TREND_KEY,
        "old_count",
        "event_count as new_count",
        "old_change_pct",
        "yoy_change_pct as new_change_pct",
    )


def _init_mart(store: Store, mart_name: str, df: DataFrame) -> None:
    with store.transaction() as txn:
        txn.replace(mart_name, df)
        txn.marks.pop(_mark(mart_name), None)


def _mark(mart_name: str) -> str:
    return f"{mart_name}.received_through"


def _get_watermark(snapshot: Snapshot, mart_name: str) -> datetime | None:
    watermark_iso = snapshot.marks.get(_mark(mart_name))
    return datetime.fromisoformat(watermark_iso) if watermark_iso else None


def _is_batch_applied(snapshot: Snapshot, mart_name: str, batch_end: datetime) -> bool:
    watermark = _get_watermark(snapshot, mart_name)
    return watermark is not None and batch_end <= watermark


def _consume_batch(
    txn: Transaction, mart_name: str, feed: DataFrame, batch_end: datetime
) -> DataFrame:
    """Return the unprocessed messages up to ``batch_end`` and advance the mart's watermark in the transaction."""
    watermark = _get_watermark(txn, mart_name)
    txn.marks[_mark(mart_name)] = max(batch_end, watermark or batch_end).isoformat()
    batch_df = feed.filter(col("received_at") <= batch_end)
    return batch_df.filter(col("received_at") > watermark) if watermark else batch_df
