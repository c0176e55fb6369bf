"""Commit each micro-batch of a stream to a store exactly once."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geoevents.operators.projection import create_literal_df
from geoevents.operators.scratch import materialize, scratch_scope
from geoevents.session import overriding
from geoevents.sources.store import Transaction, Snapshot, Store

_NO_BATCH = -1
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A streaming query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``changes`` and an ``apply`` callback that writes each micro-batch to a store's tables.

    The batch ID is committed in the same transaction as the data, so writes are idempotent when
    Spark replays the last batch after a restart. The checkpoint is kept inside the store, so the
    two are always moved or restored together.
    """

    name: str
    changes: DataFrame
    apply: Callable[[Transaction, DataFrame], None]

    def start(
        self, store: Store, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` options are passed to Spark, e.g. ``processingTime="1 minute"``.

        ``state_partitions`` cannot change after the first start, and each partition adds overhead to every
        batch. It defaults to the session's shuffle partitions, which are sized for the largest batch job.
        """
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.root}/_checkpoints/{self.name}")
            .foreachBatch(
                lambda batch_df, batch_id: self._commit(store, batch_df, batch_id)
            )
        )
        conf_overrides = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with _START_LOCK, overriding(store.spark, conf_overrides):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, store: Store, state_partitions: int | None = None) -> Snapshot:
        """Process all available input, then stop. The job's tables are created even if there is no input."""
        # Spark lists a batch's files again before reading them, by default with one task per file.
        with overriding(
            store.spark,
            {
                _LISTING_PARALLELISM_KEY: str(
                    store.spark.sparkContext.defaultParallelism
                )
            },
        ):
            self.start(store, state_partitions, availableNow=True).awaitTermination()
        if self._mark not in store.snapshot().marks:
            self._commit(
                store,
                create_literal_df(store.spark, [], self.changes.schema.toDDL()),
                _NO_BATCH,
            )
        return store.snapshot()

    @property
    def _mark(self) -> str:
        return f"{self.name}.last_batch"

    def _commit(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Evaluate the batch even if it is already committed, or the query's state store would not advance.
            changes_df = materialize(batch_df, store.spark)
            if store.snapshot().marks.get(self._mark, batch_id - 1) < batch_id:
                with store.transaction() as txn:
                    self.apply(txn, changes_df)
                    txn.marks[self._mark] = batch_id
