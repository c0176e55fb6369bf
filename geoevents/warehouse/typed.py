"""Parse raw records into a typed table, recording a rejection reason for each invalid value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, isnull, when

from geoevents.functions.parsing import date_status, is_missing_coordinate
from geoevents.operators.projection import with_columns_once
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    with_coordinate_values,
    with_event_date,
)
from geoevents.sources.store import Snapshot, Store
from geoevents.sources.tables import FIELDS

TYPED = "typed_records"
QUARANTINE = "rejected_values"


def typed_records(records: DataFrame) -> DataFrame:
    """Return one row per record with its category, name, typed values, and coordinate and date validation status."""
    return _with_validation_status(records).selectExpr(
        "category",
        "name",
        "latitude_value as latitude",
        "longitude_value as longitude",
        "event_date",
        "coordinate_status",
        "date_status",
    )


def rejected_values(records: DataFrame) -> DataFrame:
    """Return the raw fields and rejection ``reason`` of records with a value that is present but invalid."""
    reasons = [
        when(isnull(f"{name}_value") & ~is_missing_coordinate(name), f"{name} unusable")
        for name in LOCATION_COLUMNS
    ]
    reasons.append(
        expr("if(date_status in ('ok', 'missing'), null, 'date ' || date_status)")
    )
    return (
        _with_validation_status(records)
        .select(*FIELDS, concat_ws(", ", *reasons).alias("reason"))
        .filter("reason != ''")
    )


def publish_typed_records(store: Store, records: DataFrame) -> Snapshot:
    """Write the typed table and its quarantine table in a single commit."""
    with store.transaction() as txn:
        txn.replace_all(
            {TYPED: typed_records(records), QUARANTINE: rejected_values(records)}
        )
    return txn


def _with_validation_status(records: DataFrame) -> DataFrame:
    coordinate_status = (
        when(isnotnull("latitude_value") & isnotnull("longitude_value"), "ok")
        .when(
            is_missing_coordinate("latitude") | is_missing_coordinate("longitude"),
            "missing",
        )
        .otherwise("unusable")
    )
    return with_columns_once(
        with_event_date(with_coordinate_values(records)),
        coordinate_status=coordinate_status,
        date_status=date_status("date", col("event_date")),
    )
