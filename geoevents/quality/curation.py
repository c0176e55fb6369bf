"""Curated warehouse: quarantine records that would distort the maps, and publish only if the data tests pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from geoevents.functions.categories import KNOWN_CATEGORIES
from geoevents.functions.grid import CELL, cell_label, cell_of
from geoevents.functions.keys import event_key, text_digest
from geoevents.operators.joins import join_lookup
from geoevents.operators.projection import sum_columns
from geoevents.operators.scratch import materialize, scratch_scope
from geoevents.plans.records import LOCATION_COLUMNS, has_coordinates, with_coordinates
from geoevents.quality.declared import WAREHOUSE_TESTS, DataTest, run_tests
from geoevents.quality.profiles import find_suspect_locations
from geoevents.sources.store import Snapshot, Store
from geoevents.sources.tables import FIELDS
from geoevents.warehouse.build import write_warehouse
from geoevents.warehouse.staging import with_staging

QUARANTINE_TABLE = "rejected_records"
REJECTION_REASONS = ("bad_category", "bad_location", "copy")

_DIGEST_COLUMNS = ("digest_a", "digest_b")


class DataQualityError(ValueError):
    """Raised when the new tables fail a declared test and are not published."""


def build_curated(
    store: Store, records: DataFrame, tests: Sequence[DataTest] = WAREHOUSE_TESTS
) -> Snapshot:
    """Atomically publish a warehouse of the valid records and a quarantine table of the rejected ones.

    The rejection ``reason`` is the first that applies: an unknown category, a missing or suspect location, or a
    duplicate of another record's event key and description.
    """
    with store.transaction() as txn, scratch_scope(store.spark):
        validated = materialize(_with_rejection_reason(records))
        txn.replace(QUARANTINE_TABLE, validated.filter("reason is not null"))
        write_warehouse(txn, validated.filter("reason is null"))
        if failed := run_tests(with_staging(txn), tests).filter("not passed").collect():
            raise DataQualityError(
                ", ".join(
                    f"{row.test_name} on {row.table_name}.{row.column_name}"
                    for row in failed
                )
            )
    return txn


def summarise_curation(curated: Snapshot) -> DataFrame:
    """Summarise each region's raw count, rejected counts by reason, and the count and indices of accepted records."""
    count_columns = [f"{reason}_count" for reason in (*REJECTION_REASONS, "kept")]
    rejected = (
        with_coordinates(curated[QUARANTINE_TABLE])
        .withColumns(cell_of())
        .groupBy(*CELL)
        .agg(
            *(
                count_if(col("reason") == reason).alias(name)
                for reason, name in zip(REJECTION_REASONS, count_columns)
            )
        )
        .withColumn("region", cell_label())
    )
    accepted = curated["region_comparison"].withColumnRenamed(
        "total_count", "kept_count"
    )
    return (
        rejected.unionByName(accepted, allowMissingColumns=True)
        .fillna(0, count_columns)
        .groupBy("region")
        .agg(
            F.sum(expr(" + ".join(count_columns))).alias("raw_count"),
            *sum_columns(*count_columns),
            *(F.max(name).alias(name) for name in ("risk_index", "tourism_index")),
        )
    )


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    """Return the six source fields and a rejection ``reason``, which is null for accepted records.

    Among duplicates, the record whose raw coordinate strings sort first is accepted.
    """
    suspect_locations = materialize(
        find_suspect_locations(records).select(
            *LOCATION_COLUMNS, lit(True).alias("suspect")
        )
    )
    parsed = with_coordinates(records.withColumn("raw", struct(*FIELDS))).join(
        suspect_locations, list(LOCATION_COLUMNS), "left"
    )
    is_unknown_category = ~coalesce(col("category").isin(*KNOWN_CATEGORIES), lit(False))
    # The added columns are stored and shuffled with every record, so keep them to three numbers: a two-part
    # content hash and a row ID.
    flagged = materialize(
        parsed.withColumn("content", concat_ws(":", event_key(), "description")).select(
            "raw.*",
            when(is_unknown_category, REJECTION_REASONS[0])
            .when(~has_coordinates() | col("suspect"), REJECTION_REASONS[1])
            .alias("flaw"),
            *(
                part.alias(name)
                for part, name in zip(text_digest("content"), _DIGEST_COLUMNS)
            ),
            monotonically_increasing_id().alias("serial"),
        )
    )
    first_row_id = F.min(struct(*LOCATION_COLUMNS, "serial"))["serial"]
    digest_groups = (
        flagged.filter("flaw is null")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(first_row_id.alias("first"), count("*").alias("n"))
    )
    duplicate_reason = when(col("serial") != col("first"), REJECTION_REASONS[2])
    return join_lookup(flagged, digest_groups.filter("n > 1"), _DIGEST_COLUMNS).select(
        *FIELDS, coalesce("flaw", duplicate_reason).alias("reason")
    )
