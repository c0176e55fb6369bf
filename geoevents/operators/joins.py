"""Joins for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from geoevents.operators.projection import repartition_for_fanout
from geoevents.operators.scratch import materialize_with_metrics
from geoevents.session import get_shuffle_partitions

HOT_KEY_FRACTION = 0.02

# Limits hot key replication so that a small table can still be broadcast.
_MAX_SALT_BUCKETS = 4096


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to an aggregated lookup table with one row per key.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle.
    An aggregate on the join key doesn't, as the join would run in the same stage. Rebalancing the
    lookup adds a stage boundary and provides size statistics, so that a small lookup is broadcast.
    """
    return rows.join(lookup.hint("rebalance"), list(on), how)


def join_lookup_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_key_fraction: float = HOT_KEY_FRACTION,
) -> DataFrame:
    """Left join Parquet-backed ``rows`` to a lookup table with one row per key, salting hot and null keys.

    One shuffle-free scan of the key column finds at most ``1 / hot_key_fraction`` keys, including all
    that account for that fraction of the rows. Only their lookup rows are replicated. The salt comes
    from the Parquet row index, which distinguishes exact duplicates and is stable across task retries.
    """
    (hot_keys,) = rows.dropna(subset=key).freqItems([key], hot_key_fraction).first()
    is_hot = isnull(key) | col(key).isin(hot_keys)
    num_buckets = min(8 * get_shuffle_partitions(rows.sparkSession), _MAX_SALT_BUCKETS)
    salted = rows.withColumn(
        "lane",
        when(is_hot, pmod(F.hash("_metadata.row_index"), num_buckets)).otherwise(0),
    )
    replicated = lookup.withColumn(
        "lane", explode(sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0)))
    )
    return salted.join(replicated, [key, "lane"], "left").drop("lane")


class SaltedJoinTable:
    """The right side of many-to-many joins, salted so a left row matches at most about ``lane_rows`` rows per task.

    AQE detects skew by input size, so it misses keys with a small input but a huge join output.
    The right rows of each hot key are therefore split into salt buckets, and the left rows are
    replicated to every bucket. Key counts are computed once and reused across joins.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], lane_rows: int):
        self.rows, self._on = rows, list(on)
        bucket_counts = rows.groupBy(*on).agg(
            ceil(count("*") / lane_rows).alias("lanes")
        )
        self._crowded, self._crowded_keys = materialize_with_metrics(
            bucket_counts.filter("lanes > 1"), count("*")
        )

    def join(self, left: DataFrame) -> DataFrame:
        """Inner join ``left`` with this table."""
        if not self._crowded_keys:
            return left.join(self.rows, self._on)
        num_buckets = coalesce("lanes", lit(1))
        row_salt = pmod(xxhash64(*self.rows.columns), num_buckets)
        all_salts = explode(sequence(lit(0), num_buckets - 1))
        salted = self.rows.join(self._crowded, self._on, "left").withColumn(
            "lane", row_salt
        )
        replicated = left.join(self._crowded, self._on, "left").withColumn(
            "lane", all_salts
        )
        replicated, salted = (
            repartition_for_fanout(side.drop("lanes"), *self._on, "lane")
            for side in (replicated, salted)
        )
        # Force a sort-merge join: Spark's size estimate ignores the replication and could trigger a broadcast.
        return replicated.hint("merge").join(salted, [*self._on, "lane"]).drop("lane")


def join_in_lanes(
    left: DataFrame, right: DataFrame, on: Sequence[str], lane_rows: int
) -> DataFrame:
    """Run a one-off join using :class:`SaltedJoinTable`. The right side is read twice and should be cheap to read."""
    return SaltedJoinTable(right, on, lane_rows).join(left)


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key occurs in ``other``, using null-safe equality."""
    return _null_safe_join(rows, other, on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not occur in ``other``: the complement of :func:`semi_join`."""
    return _null_safe_join(rows, other, on, "left_anti")


def _null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*(f"{name} as wanted_{name}" for name in on))
    return rows.join(
        other_keys, expr(" and ".join(f"{name} <=> wanted_{name}" for name in on)), how
    )
