"""Versioned Parquet tables with atomic multi-table commits.

Spark commits one directory at a time, and an overwrite deletes the old data before the new data
is committed. Every write therefore goes to a new directory, and a versioned JSON manifest then lists
the directories that make up each table. Readers use the latest manifest, so they never see
uncommitted data, and a failed run needs no cleanup before the next one.

Committed files are never modified or deleted, so a snapshot stays readable indefinitely.
"""

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import StructType

from geoevents.operators.concurrency import run_concurrently
from geoevents.operators.joins import semi_join
from geoevents.operators.scratch import new_scratch_path
from geoevents.sources.filesystem import Folder, UniqueFolder, write_parquet
from geoevents.sources.layers import (
    TOMBSTONE_COLUMN,
    LayeredTable,
    find_compaction_start,
    with_tombstones,
)

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first; the transaction must be retried against the new version."""


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames at one version. ``marks`` holds the jobs' progress markers."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: dict, marks: dict
    ):
        self.spark = spark
        self.version = version
        self.marks = marks
        self._root = root
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._layers(name).rows()

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def _layers(self, name: str, start: int = 0) -> LayeredTable:
        metadata = self._tables[name]
        return LayeredTable(
            self.spark,
            f"{self._root}/{name}",
            metadata["schema"],
            metadata["key"],
            metadata["layers"][start:],
        )


class Transaction(Snapshot):
    """The next, uncommitted version. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark,
            base._root,
            base.version + 1,
            dict(base._tables),
            dict(base.marks),
        )
        self._written: list[UniqueFolder] = []

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "key": [],
            "layers": self._write(name, df),
        }

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def append(
        self, name: str, df: DataFrame, condense: Transform | None = None
    ) -> None:
        """Append ``df`` to the table, creating it if needed. ``condense`` is applied to layers during compaction."""
        self._add(name, df, condense=condense)

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.append, name, df) for name, df in tables.items()]
        )

    def merge(
        self, name: str, df: DataFrame, deletes_df: DataFrame, key: Sequence[str]
    ) -> None:
        """Tombstone the existing rows that match ``deletes_df`` on ``key``, and insert ``df``.

        ``key`` is a list of SQL expressions and must be the same for every merge into a table. Existing files are
        not read or rewritten until compaction is triggered.
        """
        self._add(name, with_tombstones(df, deletes_df) if name in self else df, key)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` on the ``key`` columns, creating the table if needed."""
        self.merge(name, df, df.select(*key), key)

    def fold(
        self, name: str, df: DataFrame, key: Sequence[str], combine: Transform
    ) -> None:
        """Like :meth:`upsert`, but aggregate the new and existing rows for each key using ``combine``.

        If the first key column is a date or timestamp, the lookup skips files that end before the earliest new row.
        """
        union_df = df
        if name in self:
            in_range = isnull(key[0]) | (
                col(key[0]) >= df.select(F.min(key[0])).scalar()
            )
            union_df = semi_join(self[name].filter(in_range), df, key).unionByName(df)
        self.merge(name, combine(union_df), df.select(*key).distinct(), key)

    def _add(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        condense: Transform | None = None,
    ) -> None:
        schema = StructType(
            [field for field in df.schema if field.name != TOMBSTONE_COLUMN]
        )
        metadata = self._tables.get(
            name, {"schema": schema.jsonValue(), "key": [], "layers": []}
        )
        expected_schema = StructType.fromJson(metadata["schema"]).simpleString()
        if expected_schema != schema.simpleString():
            raise ValueError(
                f"{name} holds {expected_schema} and cannot take {schema.simpleString()}"
            )
        if key and metadata["key"] not in ([], list(key)):
            raise ValueError(f"{name} is merged by {metadata['key']}, not by {key}")
        layers = [*metadata["layers"], *self._write(name, df)]
        self._tables[name] = metadata = {
            **metadata,
            "key": list(key or metadata["key"]),
            "layers": layers,
        }
        if (start := find_compaction_start(layers)) is not None:
            compacted_df = self._layers(name, start).merged(above_others=start > 0)
            metadata["layers"] = [
                *layers[:start],
                *self._write(
                    name, condense(compacted_df) if condense else compacted_df
                ),
            ]

    def _write(self, name: str, df: DataFrame) -> list[dict]:
        """Write a new layer and return a list containing its metadata, or an empty list if ``df`` is empty."""
        folder = UniqueFolder(self.spark, f"{self._root}/{name}", f"v{self.version}")
        observation = Observation()
        self._written.append(folder)
        tombstone_count = expr(
            f"count({TOMBSTONE_COLUMN if TOMBSTONE_COLUMN in df.columns else 'null'}) as tombstones"
        )
        write_parquet(
            df.observe(observation, expr("count(*) as rows"), tombstone_count),
            folder.path,
        )
        layer = {"name": folder.name, **observation.get}
        return [layer] if layer["rows"] else []

    def _discard(self) -> None:
        for folder in self._written:
            folder.remove()

    def _discard_superseded(self) -> None:
        referenced_layers = {
            layer["name"]
            for metadata in self._tables.values()
            for layer in metadata["layers"]
        }
        for folder in self._written:
            if folder.name not in referenced_layers:
                folder.remove()


class Store:
    """A directory of versioned tables.

    On file systems where rename does not overwrite, such as HDFS, one of two concurrent writers fails cleanly.
    On object stores, run one writer per store at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = Folder(spark, f"{self.root}/_versions")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch directory. It is deleted when the application ends."""
        return cls(spark, new_scratch_path(spark, "store"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest by default. Version 0 has no tables."""
        version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self._versions.read_text(_version_filename(version)))
            if version
            else {}
        )
        return Snapshot(
            self.spark,
            self.root,
            version,
            manifest.get("tables", {}),
            manifest.get("marks", {}),
        )

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot()[name]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the committed table."""
        with self.transaction() as txn:
            txn.replace(name, df)
        return txn[name]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or roll them back if it raises."""
        txn = Transaction(self.snapshot())
        try:
            yield txn
        except Exception:
            txn._discard()
            raise
        try:
            manifest_json = json.dumps({"tables": txn._tables, "marks": txn.marks})
            self._versions.create_text(_version_filename(txn.version), manifest_json)
        except FileExistsError as error:
            txn._discard()
            raise ConcurrentCommitError(
                f"version {txn.version} of {self.root} is already published"
            ) from error
        txn._discard_superseded()

    def unused_folders(self, kept_versions: int = 2) -> list[str]:
        """List the layer directories not referenced by the last ``kept_versions`` versions.

        They can be deleted once no reader is using an older snapshot.
        """
        latest = self._newest_version()
        retained = [
            self.snapshot(version)._tables
            for version in range(max(latest - kept_versions, 0) + 1, latest + 1)
        ]
        referenced = {
            (name, layer["name"])
            for tables in retained
            for name in tables
            for layer in tables[name]["layers"]
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name in sorted(set().union(*retained))
            for folder in Folder(self.spark, f"{self.root}/{name}").names()
            if (name, folder) not in referenced
            and _parse_folder_version(folder) <= latest
        ]

    def _newest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no directory listing is needed."""
        low, high = 0, 1
        while self._versions.has(_version_filename(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high)
                if self._versions.has(_version_filename(mid))
                else (low, mid)
            )
        return low


def _version_filename(version: int) -> str:
    return f"{version:010d}.json"


def _parse_folder_version(folder_name: str) -> float:
    """Parse the version from a layer directory name. Return infinity for entries not written by a transaction."""
    match = re.fullmatch(r"v([0-9]+)-[0-9a-f]{32}", folder_name)
    return int(match[1]) if match else math.inf
