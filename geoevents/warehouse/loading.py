"""Atomically load releases of JSON files into the raw table."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, raise_error

from geoevents.operators.projection import create_literal_df
from geoevents.operators.scratch import scratch_scope
from geoevents.sources.filesystem import file_count
from geoevents.sources.json_files import (
    extract_records,
    list_files,
    parse_files,
    list_release_folders,
)
from geoevents.sources.json_parts import read_parts
from geoevents.sources.store import Transaction, Store
from geoevents.sources.tables import FIELDS, RECORD_SCHEMA
from geoevents.warehouse.staging import RAW

log = logging.getLogger(__name__)

_INVALID_FILE_MESSAGE = "a file is not one JSON array of objects"
_ATTEMPT_SCHEMA = "release_no int, file_count bigint, unsound_files bigint, outcome string, rows_after bigint, live_release int"


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``release_no`` is None if there was no release to load."""

    release_no: int | None = None
    file_count: int = 0
    record_count: int = 0


class InvalidReleaseError(ValueError):
    """Raised when a release has no files, or has a file that isn't exactly one JSON array of objects."""


class NoValidReleaseError(ValueError):
    """Raised when the input has no release whose files are all valid."""


def write_raw(
    txn: Transaction, records: DataFrame, release_no: int | None = None
) -> None:
    """Overwrite the raw table with the six record fields cast to strings, and store the load timestamp."""
    txn.replace(
        RAW, records.selectExpr(*(f"string({field}) as {field}" for field in FIELDS))
    )
    txn.marks.update(
        release_no=release_no, loaded_at=datetime.now(timezone.utc).isoformat()
    )


def write_release(txn: Transaction, release_no: int, path: str) -> LoadReport:
    """Overwrite the raw table with one release, or raise :class:`InvalidReleaseError`.

    Uncommitted writes are invisible to readers, so files are validated and written in a single pass.
    The first invalid file aborts the write.
    """
    with scratch_scope(txn.spark):
        parsed = parse_files(read_parts(txn.spark, path))
        observation = Observation()
        validated = parsed.select(
            "start",
            coalesce("objects", raise_error(lit(_INVALID_FILE_MESSAGE))).alias(
                "objects"
            ),
        )
        metrics = expr("count_if(start = 0) as files"), expr(
            "zeroifnull(sum(array_size(objects))) as records"
        )
        try:
            write_raw(
                txn,
                extract_records(validated.observe(observation, *metrics)),
                release_no,
            )
        except (PySparkException, Py4JJavaError) as error:
            if _INVALID_FILE_MESSAGE not in str(error):
                raise
            raise InvalidReleaseError(
                f"release {release_no}: {_INVALID_FILE_MESSAGE}"
            ) from None
    # Zero-byte files are also invalid. They are listed but never read, so compare the file counts.
    if not 0 < observation.get["files"] == file_count(list_files(txn.spark, path)):
        raise InvalidReleaseError(
            f"release {release_no}: it has no files, or an empty one"
        )
    log.info(
        "release %d: loaded %d records from %d files",
        release_no,
        observation.get["records"],
        observation.get["files"],
    )
    return LoadReport(release_no, observation.get["files"], observation.get["records"])


def write_latest_release(
    txn: Transaction, input_dir: str, allow_empty: bool = False
) -> LoadReport:
    """Overwrite the raw table with the highest-numbered release whose files are all valid.

    If there is none, raise :class:`NoValidReleaseError` so that bad input cannot wipe the
    warehouse. With ``allow_empty``, truncate the table instead.
    """
    for release_no, path in reversed(
        list_release_folders(txn.spark, input_dir).items()
    ):
        try:
            return write_release(txn, release_no, path)
        except InvalidReleaseError as error:
            log.warning("skipped %s", error)
    if not allow_empty:
        raise NoValidReleaseError(f"no sound release in {input_dir}")
    _write_empty_raw(txn)
    return LoadReport()


def load_latest_release(
    store: Store, input_dir: str, allow_empty: bool = False
) -> LoadReport:
    """Overwrite the raw table with the latest valid release in a single commit."""
    with store.transaction() as txn:
        return write_latest_release(txn, input_dir, allow_empty)


def load_each_release(store: Store, input_dir: str) -> DataFrame:
    """Try to load each release in ascending order, returning one row per attempt with the resulting raw table state."""
    if RAW not in store.snapshot():
        with store.transaction() as txn:
            _write_empty_raw(txn)
    attempts = []
    for release_no, path in list_release_folders(store.spark, input_dir).items():
        try:
            with store.transaction() as txn:
                file_counts, outcome = (
                    write_release(txn, release_no, path).file_count,
                    0,
                ), "committed"
        except InvalidReleaseError as error:
            log.warning("rolled back %s", error)
            file_counts, outcome = _count_files(store.spark, path), "rolled_back"
        snapshot = store.snapshot()
        attempts.append(
            (
                release_no,
                *file_counts,
                outcome,
                snapshot[RAW].count(),
                snapshot.marks.get("release_no"),
            )
        )
    return create_literal_df(store.spark, attempts, _ATTEMPT_SCHEMA).filter(
        "file_count > 0"
    )


def _count_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total and invalid file counts for a release."""
    with scratch_scope(spark):
        file_validity = (
            parse_files(read_parts(spark, path))
            .groupBy("path")
            .agg(expr("every(objects is not null) sound"))
        )
        total_files = file_count(list_files(spark, path))
        return total_files, total_files - file_validity.filter("sound").count()


def _write_empty_raw(txn: Transaction) -> None:
    write_raw(txn, create_literal_df(txn.spark, [], RECORD_SCHEMA))
