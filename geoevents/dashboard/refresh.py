"""Precompute and store the dashboard frames so that a page load only reads a small table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from geoevents.dashboard import frames
from geoevents.operators.concurrency import run_concurrently
from geoevents.operators.projection import union_all
from geoevents.operators.scratch import scratch_scope
from geoevents.plans.star import Tables
from geoevents.sources.store import Transaction, Snapshot, Store

# Record count column for the frames that don't use event_count.
_RECORD_COUNT_COLUMNS = {"regions": "total_count", "risk_levels": "total_events"}


def refresh_dashboard(warehouse: Snapshot, dashboard_store: Store) -> Snapshot:
    """Replace all nine frames in a single commit. All read the same warehouse snapshot, so the pages are consistent."""
    page_writers = (_write_overview, _write_heat_map, _write_trends, _write_regions)
    with dashboard_store.transaction() as txn, scratch_scope(dashboard_store.spark):
        run_concurrently(
            dashboard_store.spark,
            [partial(write_page, txn, warehouse) for write_page in page_writers],
        )
        txn.marks["warehouse_version"] = warehouse.version
    return txn


def compute_frame_sizes(dashboard_tables: Tables) -> DataFrame:
    """Return the row count and total event count of each stored frame."""
    return union_all(
        df.select(
            lit(name).alias("frame"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(_RECORD_COUNT_COLUMNS.get(name, "event_count"))).alias(
                "event_total"
            ),
        )
        for name, df in dashboard_tables.items()
    )


def _write_overview(draft: Transaction, warehouse: Tables) -> None:
    draft.replace(
        "categories",
        frames.build_category_breakdown(frames.count_by_category_from_star(warehouse)),
    )
    draft.replace("groups", frames.build_group_totals(draft["categories"]))


def _write_heat_map(draft: Transaction, warehouse: Tables) -> None:
    heatmap = warehouse["geo_heatmap"]
    draft.replace_all(
        {
            "map": frames.build_map_points(heatmap),
            "top_cells": frames.top_cells(heatmap),
        }
    )


def _write_trends(draft: Transaction, warehouse: Tables) -> None:
    trends = frames.filter_trends_by_category(warehouse["time_trends"])
    frame_builders = {
        "annual": frames.annual_volume,
        "seasons": frames.seasonality,
        "changes": frames.recent_changes,
    }
    draft.replace_all(
        {name: build_frame(trends) for name, build_frame in frame_builders.items()}
    )


def _write_regions(draft: Transaction, warehouse: Tables) -> None:
    comparison = warehouse["region_comparison"]
    draft.replace_all(
        {
            "regions": frames.rank_regions(comparison),
            "risk_levels": frames.risk_levels(comparison),
        }
    )
