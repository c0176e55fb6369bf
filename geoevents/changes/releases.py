"""Compare two releases and maintain the location dimension across them.

The comparisons union both releases and aggregate. This avoids an outer join and lets partial
aggregation reduce skewed natural keys or cells before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from geoevents.functions.grid import CELL
from geoevents.functions.keys import text_digest
from geoevents.functions.risk import UNRATED, indices, risk_level
from geoevents.operators.projection import sum_where, sum_columns
from geoevents.operators.scratch import materialize
from geoevents.plans import star, tallies
from geoevents.plans.records import IDENTITY_COLUMNS, LOCATION_COLUMNS, with_coordinates
from geoevents.sources.store import Store


def diff_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the natural keys that were added or removed, or whose descriptions or duplicate counts changed."""
    is_new = col("is_new")
    version_counts_df = (
        with_coordinates(_union_releases(old_df, new_df))
        .groupBy(*IDENTITY_COLUMNS, *text_digest("description"))
        .agg(count_if(~is_new).alias("old_count"), count_if(is_new).alias("new_count"))
    )
    return (
        version_counts_df.groupBy(*IDENTITY_COLUMNS)
        .agg(
            expr("bool_or(old_count != new_count) as differs"),
            *sum_columns("old_count", "new_count"),
        )
        .filter("differs")
        .selectExpr(
            *IDENTITY_COLUMNS,
            "case when old_count = 0 then 'added' when new_count = 0 then 'removed' else 'changed' end as status",
            "old_count",
            "new_count",
        )
    )


def compute_risk_migration(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count cells and their records for each (old, new) risk level pair."""
    counts_df = (
        _union_releases(tallies.to_cell_counts(old_df), tallies.to_cell_counts(new_df))
        .groupBy(*CELL, "is_new")
        .agg(*tallies.group_counts())
    )
    rated_df = counts_df.withColumns(indices()).withColumn("level", risk_level())
    agg_exprs = []
    for prefix, in_release in {"old": ~col("is_new"), "new": col("is_new")}.items():
        agg_exprs.append(
            coalesce(F.max(when(in_release, col("level"))), lit(UNRATED)).alias(
                f"{prefix}_level"
            )
        )
        agg_exprs.append(sum_where(in_release, "total_count").alias(f"{prefix}_events"))
    by_transition = (
        rated_df.groupBy(*CELL).agg(*agg_exprs).groupBy("old_level", "new_level")
    )
    return by_transition.agg(
        count("*").alias("region_count"), *sum_columns("old_events", "new_events")
    )


def extend_dim_location(store: Store, records: DataFrame) -> DataFrame:
    """Append a release's new locations to the stored dimension and return every location with its status.

    Existing rows are not rewritten, so their keys are stable. The status is ``new``, ``kept``,
    or ``retired`` if the location is missing from the release.
    """
    incoming_df = star.dim_location(records).selectExpr(
        *LOCATION_COLUMNS, "location_id as new_id", "geo_hash as new_hash"
    )
    with store.transaction() as txn:
        existing_df = txn["dim_location"]
        merged_df = materialize(
            existing_df.join(incoming_df, list(LOCATION_COLUMNS), "full").selectExpr(
                "coalesce(location_id, new_id) as location_id",
                "location_id as old_location_id",
                *LOCATION_COLUMNS,
                "coalesce(geo_hash, new_hash) as geo_hash",
                "case when location_id is null then 'new' when new_id is null then 'retired' else 'kept' end as status",
            )
        )
        txn.append(
            "dim_location",
            merged_df.filter("status = 'new'").select(existing_df.columns),
        )
    return merged_df


def _union_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
