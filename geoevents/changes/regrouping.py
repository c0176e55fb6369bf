"""Reassign categories to different groups in a stored warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from geoevents.functions.risk import risk_level
from geoevents.plans.tallies import GROUP_COUNT_COLUMNS
from geoevents.sources.store import Snapshot, Store
from geoevents.warehouse.build import write_marts


def reassign_category_groups(store: Store, new_groups: Mapping[str, str]) -> Snapshot:
    """Update the given categories' groups in ``dim_category`` and rebuild the marts. Other tables are unchanged."""
    overrides = (
        when(col("category_name") == category, group)
        for category, group in new_groups.items()
    )
    group_expr = coalesce(*overrides, col("category_group"))
    with store.transaction() as txn:
        txn.replace(
            "dim_category", txn["dim_category"].withColumn("category_group", group_expr)
        )
        write_marts(txn)
    return txn


def find_changed_regions(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the regions whose group counts differ between two snapshots, with old and new indices and risk levels."""
    old_df, new_df = (
        snapshot["region_comparison"].select(
            "region",
            "total_count",
            struct(*GROUP_COUNT_COLUMNS).alias(f"{prefix}_counts"),
            *(
                col(name).alias(f"{prefix}_{name}")
                for name in ("risk_index", "tourism_index")
            ),
            risk_level().alias(f"{prefix}_level"),
        )
        for prefix, snapshot in (("old", before), ("new", after))
    )
    output_columns = (
        f"{prefix}_{name}"
        for name in ("risk_index", "tourism_index", "level")
        for prefix in ("old", "new")
    )
    joined_df = old_df.join(new_df, ["region", "total_count"])
    return joined_df.filter("old_counts != new_counts").select(
        "region", "total_count", *output_columns
    )
