"""Audit source JSON files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    flatten,
    lit,
    map_keys,
    sort_array,
    transform,
    when,
)

from geoevents.operators.scratch import materialize, scratch_scope
from geoevents.sources.json_files import parse_files
from geoevents.sources.store import Snapshot, Store
from geoevents.sources.tables import FIELDS

AUDIT_TABLE = "file_audit"
QUARANTINE_TABLE = "unsound_files"


def audit_files(store: Store, files: DataFrame) -> Snapshot:
    """Publish each file's parse status and schema drift, and quarantine the content of malformed files.

    All metrics are computed within the file's own row, so each file is parsed once and no shuffle is needed.
    """
    expected_keys = lit(list(FIELDS))
    objects = col("objects")
    incomplete = F.filter(
        objects,
        lambda item: array_size(array_except(expected_keys, map_keys(item))) > 0,
    )
    all_keys = flatten(transform(objects, lambda item: map_keys(item)))
    audit_results = parse_files(files).select(
        "file_id",
        "release_no",
        objects.isNotNull().alias("sound"),
        array_size(objects).cast("bigint").alias("object_count"),
        array_size(incomplete).cast("bigint").alias("incomplete_count"),
        sort_array(array_except(all_keys, expected_keys)).alias("extra_keys"),
        when(objects.isNull(), col("content")).alias("content"),
    )
    with store.transaction() as txn, scratch_scope(store.spark):
        audit_results = materialize(audit_results)
        malformed = audit_results.filter("not sound").select(
            "file_id", "release_no", "content"
        )
        txn.replace_all(
            {AUDIT_TABLE: audit_results.drop("content"), QUARANTINE_TABLE: malformed}
        )
    return txn
