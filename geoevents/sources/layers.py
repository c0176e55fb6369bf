"""A table stored as layers of Parquet files, so write cost scales with the change rather than the table size.

Each change adds a layer of rows and *tombstones*. A tombstone marks rows with the same key in older layers as deleted.
Reads apply tombstones in a single anti join (merge-on-read), and layers of similar size are periodically compacted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64
from pyspark.sql.types import StructType

from geoevents.operators.projection import union_all

TOMBSTONE_COLUMN = "_tombstone"

_MIN_LAYERS_TO_COMPACT = 4


def with_tombstones(df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Union new rows with tombstones. ``deletes_df`` needs only the columns referenced by the table's key."""
    return df.unionByName(
        deletes_df.withColumn(TOMBSTONE_COLUMN, lit(True)), allowMissingColumns=True
    )


def find_compaction_start(layers: Sequence[dict]) -> int | None:
    """Return the index of the oldest layer that is no larger than all newer layers combined.

    Returns None if there is no such layer or too few layers to compact. Compacting from this index keeps both
    the layer count and write amplification logarithmic in the number of rows.
    """
    sizes = [layer["rows"] for layer in layers]
    return next(
        (
            i
            for i in range(len(sizes) - _MIN_LAYERS_TO_COMPACT + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        ),
        None,
    )


class LayeredTable:
    """A range of a table's layers, oldest first. ``key`` is a list of SQL expressions compared with null-safe equality."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: dict,
        key: Sequence[str],
        layers: Sequence[dict],
    ):
        self._spark = spark
        self._folder = table_dir
        self._key = key
        self._layers = layers
        self._schema = StructType.fromJson(schema)

    def rows(self) -> DataFrame:
        """Return the rows that are not deleted by a tombstone in a newer layer."""
        if not any(layer["tombstones"] for layer in self._layers):
            return self._spark.read.schema(self._schema).parquet(
                *map(self._path, self._layers)
            )
        df = self._scan(range(len(self._layers))).filter(isnull(TOMBSTONE_COLUMN))
        if tombstone_layer_indices := [
            i for i, layer in enumerate(self._layers) if i and layer["tombstones"]
        ]:
            df, key_columns = self._with_key(df)
            tombstones_df, _ = self._with_key(
                self._scan(tombstone_layer_indices).filter(TOMBSTONE_COLUMN)
            )
            key_conditions = [
                F.expr(f"stored.{column} <=> grave.{column}") for column in key_columns
            ]
            # Put the hash first so the join's sort compares integers and rarely needs to compare full keys.
            join_conditions = [
                F.expr("stored._hash = grave._hash"),
                *key_conditions,
                F.expr("stored._layer < grave._layer"),
            ]
            df = df.alias("stored").join(
                tombstones_df.alias("grave"), join_conditions, "left_anti"
            )
        return df.select(self._schema.names)

    def merged(self, above_others: bool) -> DataFrame:
        """Return these layers compacted into one, sorted by key if the table has one.

        Set ``above_others`` to retain tombstones that still apply to older layers.
        """
        df = self.rows()
        if not self._key:
            return df.hint("rebalance")
        if above_others:
            tombstones_df = self._scan(range(len(self._layers))).filter(
                TOMBSTONE_COLUMN
            )
            df = with_tombstones(df, tombstones_df.drop("_layer").distinct())
        keyed_df, key_columns = self._with_key(df)
        return keyed_df.orderBy(*key_columns, xxhash64(*df.columns)).select(df.columns)

    def _with_key(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add the computed key columns and the key's ``_hash``. Return the DataFrame and the key column names.

        Keys are precomputed because Spark re-evaluates sort and join expressions for every row comparison.
        """
        key_columns = [
            expr if expr in self._schema.names else f"_key_{i}"
            for i, expr in enumerate(self._key)
        ]
        computed_columns = [
            F.expr(expr).alias(name)
            for name, expr in zip(key_columns, self._key)
            if name != expr
        ]
        return (
            df.select("*", *computed_columns).withColumn("_hash", F.hash(*key_columns)),
            key_columns,
        )

    def _scan(self, layer_indices: Sequence[int]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add(TOMBSTONE_COLUMN, "boolean")
        )
        return union_all(
            reader.parquet(self._path(self._layers[i])).withColumn("_layer", lit(i))
            for i in layer_indices
        )

    def _path(self, layer: dict) -> str:
        return f"{self._folder}/{layer['name']}"
