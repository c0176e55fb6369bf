"""Staging layer: the view of the raw table that all downstream layers read."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from geoevents.sources.store import Snapshot
from geoevents.sources.tables import FIELDS

RAW = "raw"
STAGING = "stg"


def stage(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Select the six string fields unchanged and add ``loaded_at`` as a literal, so it is stable across reads."""
    return raw.select(
        *FIELDS, lit(loaded_at or datetime.now(timezone.utc)).alias("loaded_at")
    )


def staging_view(warehouse: Snapshot) -> DataFrame:
    """Return the staging view of the warehouse's raw table, using its stored load timestamp."""
    loaded_at = warehouse.marks.get("loaded_at")
    return stage(warehouse[RAW], loaded_at and datetime.fromisoformat(loaded_at))


def with_staging(warehouse: Snapshot) -> dict[str, DataFrame]:
    """Return the stored tables, plus the staging view if the raw table exists."""
    return (
        {**warehouse, STAGING: staging_view(warehouse)}
        if RAW in warehouse
        else dict(warehouse)
    )
