"""Build the warehouse layer by layer and publish it in a single commit."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geoevents.operators.concurrency import run_concurrently
from geoevents.operators.scratch import materialize, scratch_scope
from geoevents.plans import marts, star, tallies
from geoevents.sources.store import Transaction, Snapshot, Store
from geoevents.warehouse import descriptions
from geoevents.warehouse.loading import write_latest_release, write_raw
from geoevents.warehouse.staging import stage, staging_view

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]


def log_layer(layer: str) -> None:
    """Log that a layer was written. This is the default progress callback."""
    log.info("written: %s", layer)


def run_warehouse_pipeline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    allow_empty: bool = False,
    after_layer: ProgressCallback = log_layer,
) -> Snapshot:
    """Run the full pipeline: load the latest valid release, then build every layer from it.

    The raw table is committed with the other tables, so readers see the previous run until this one completes.
    """
    with Store(spark, output_dir).transaction() as txn:
        write_latest_release(txn, input_dir, allow_empty)
        _write_layers(txn, after_layer)
    return txn


def build_warehouse(
    store: Store, records: DataFrame, after_layer: ProgressCallback = log_layer
) -> Snapshot:
    """Build the warehouse like :func:`run_warehouse_pipeline`, but from a DataFrame. Safe to rerun if interrupted."""
    with store.transaction() as txn:
        write_warehouse(txn, records, after_layer)
    return txn


def write_warehouse(
    txn: Transaction, records: DataFrame, after_layer: ProgressCallback = log_layer
) -> None:
    """Overwrite the raw table with the records and write every downstream layer within the transaction."""
    write_raw(txn, records)
    _write_layers(txn, after_layer)


def build_star(store: Store, raw: DataFrame) -> Snapshot:
    """Rebuild only the three dimensions and the fact table."""
    staged = stage(raw)
    with store.transaction() as txn:
        txn.replace_all(
            {"fct_events": star.fct_events(staged), **star.dimensions(staged)}
        )
    return txn


def build_marts(store: Store) -> Snapshot:
    """Rebuild only the four marts, from the published star schema."""
    with store.transaction() as txn:
        write_marts(txn)
    return txn


def _write_layers(txn: Transaction, after_layer: ProgressCallback) -> None:
    after_layer("raw")
    staged = staging_view(txn)
    txn.marks.update(
        table_descriptions=descriptions.TABLE_DESCRIPTIONS,
        column_descriptions=descriptions.COLUMN_DESCRIPTIONS,
    )
    with scratch_scope(txn.spark):
        # Aggregate once and reuse the result for the category dimension, the date dimension and the trends mart.
        daily_counts = materialize(star.count_by_category_and_date(staged))
        txn.replace_all(star.dimensions(staged, daily_counts))
        after_layer("dimensions")
        txn.replace("fct_events", star.fct_events(staged))
        after_layer("fact")
        write_marts(txn, daily_counts)
    after_layer("marts")


def write_marts(txn: Transaction, daily_counts: DataFrame | None = None) -> None:
    """Write the four marts from the transaction's star schema, reusing its precomputed ``daily_counts`` if given."""

    def write_cell_marts() -> None:
        # The fact-to-location join is the build's only large shuffle, so all three marts share its result.
        cell_counts = materialize(tallies.star_to_cell_counts(txn))
        txn.replace_all(
            {
                "region_profile": marts.region_profile(cell_counts, summed=True),
                "region_comparison": marts.region_comparison(cell_counts),
                "geo_heatmap": marts.geo_heatmap(cell_counts),
            }
        )

    def write_time_trends() -> None:
        txn.replace(
            "time_trends",
            marts.time_trends(tallies.star_to_month_counts(txn, daily_counts)),
        )

    with scratch_scope(txn.spark):
        run_concurrently(txn.spark, [write_cell_marts, write_time_trends])
