"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from geoevents.sources.filesystem import UniqueFolder, write_parquet

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing :func:`scratch_scope`, or else at application exit."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they don't accumulate in a long-running job."""
    folder = UniqueFolder(spark, _current_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage. The result is bound to ``spark``, by default the input's session.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics, so later joins
    broadcast it only if it really is small, and read only the columns they need.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the result of :func:`materialize`, followed by numeric metrics observed in the same pass (0 if empty)."""
    observation = Observation()
    names = [f"figure_{index}" for index in range(len(metrics))]
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        )
    )
    return materialized, *(observation.get[name] or 0 for name in names)


def _current_folder(spark: SparkSession) -> str:
    if scope_path := _scope_folder.get():
        return scope_path
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = UniqueFolder(spark, get_checkpoint_dir(spark), "geoevents")
        folder.remove_at_exit()
        _application_folders.setdefault(app_id, folder.path)
    return _application_folders[app_id]
