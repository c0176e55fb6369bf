"""Release comparisons and incremental jobs over a directory of input tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from geoevents.changes import corrections, incremental, regrouping, releases
from geoevents.plans import star
from geoevents.sources.replay import REPLAY_BATCHES
from geoevents.sources.store import Store
from geoevents.sources.tables import read_places, read_table
from geoevents.warehouse.build import build_warehouse
from geoevents.warehouse.staging import RAW


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events added, removed or changed between the prior and current releases."""
    return releases.diff_releases(
        read_table(spark, data_dir, "prior_places"), read_places(spark, data_dir)
    )


def release_risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells by risk level transition between the prior and current releases."""
    return releases.compute_risk_migration(
        read_table(spark, data_dir, "prior_places"), read_places(spark, data_dir)
    )


def upsert_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the prior release's location dimension with the current release, preserving existing keys."""
    store = Store.temporary(spark)
    store.publish(
        "dim_location", star.dim_location(read_table(spark, data_dir, "prior_places"))
    )
    return releases.extend_dim_location(store, read_places(spark, data_dir))


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge upserts and deletes into a stored copy of the raw table."""
    store = Store.temporary(spark)
    store.publish(RAW, read_places(spark, data_dir))
    return corrections.merge_corrections(
        store, read_table(spark, data_dir, "place_corrections")
    )[RAW]


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the version history of each corrected event, with validity periods."""
    history_df = corrections.build_version_history(
        read_table(spark, data_dir, "place_corrections")
    )
    return Store.temporary(spark).publish("correction_history", history_df)


def incremental_region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the current release's comparison mart from the feed in incremental batches."""
    store = Store.temporary(spark)
    feed = read_table(spark, data_dir, "place_feed")
    incremental.init_region_comparison(store, read_places(spark, data_dir))
    for batch_end in incremental.compute_batch_end_times(feed, REPLAY_BATCHES):
        incremental.update_region_comparison(store, feed, batch_end)
    return store.table(incremental.COMPARISON_MART)


def restate_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trends mart rows restated by late-arriving feed records, with old and new values."""
    store = Store.temporary(spark)
    feed = read_table(spark, data_dir, "place_feed")
    incremental.init_time_trends(store, read_places(spark, data_dir))
    batch_end = max(
        incremental.compute_batch_end_times(feed, 1), default=datetime.now(timezone.utc)
    )
    return incremental.restate_time_trends(store, feed, batch_end)


def reclassify_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify meteorite landings and sinkholes as hazards in a stored warehouse and return the changed regions."""
    store = Store.temporary(spark)
    before = build_warehouse(store, read_places(spark, data_dir))
    after = regrouping.reassign_category_groups(
        store, {"meteorite_landings": "hazard", "sinkholes": "hazard"}
    )
    return regrouping.find_changed_regions(before, after)
