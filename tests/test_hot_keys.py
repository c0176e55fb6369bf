"""Data skew tests: a hot key holding a third of the rows must not end up in a single partition."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from geoevents.functions.sphere import point_in_space
from geoevents.insurance.sites import score_sites_by_region
from geoevents.operators.joins import join_in_lanes, join_lookup_salted
from geoevents.operators.nearest import NearestIndex
from geoevents.plans import star, tallies
from geoevents.session import overriding
from geoevents.tourism.clusters import cluster_by_density
from geoevents.warehouse.build import build_star

ROWS = 30_000


@pytest.fixture(autouse=True)
def scaled_down(spark, spread_out) -> Iterator[None]:
    """Use Spark's default AQE skew handling, with thresholds scaled down for a few thousand rows."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overriding(spark, spark_conf):
        yield


@pytest.fixture
def piled(spark) -> DataFrame:
    """Build skewed rows: a third at one point, a third without a location, and the rest in distinct cells."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id as site_id",
        "'caves' as category",
        "case id % 3 when 0 then '39.8' when 1 then 'None' else string(id) end as latitude",
        "'-98.5' as longitude",
        "string(id) as name",
        "'' as description",
        "'2000-01-01' as date",
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .group_by("task")
        .aggregate([([], "count_all")])
    )
    partition_sizes = counts["count_all"].to_pylist()
    assert sum(partition_sizes) == ROWS
    return max(partition_sizes) / ROWS


@pytest.mark.parametrize("name", ["string(site_id)", "'exact copy'"])
def test_salted_join_balances_hot_location_without_aqe_skew_handling(
    spark, store, piled, name
):
    tables = build_star(store, piled.withColumn("name", expr(name)))
    with overriding(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = join_lookup_salted(
            tables["fct_events"], tables["dim_location"], "location_id"
        )
        assert max_partition_fraction(joined_df) < 0.15
        assert joined_df.filter("latitude = 39.8").count() == ROWS // 3


def test_dimension_joins_balance_partitions_for_hot_category(store, piled):
    tables = build_star(store, piled)
    assert (
        max_partition_fraction(star.join_dimensions(tables["fct_events"], tables)) < 0.2
    )


def test_site_to_cell_join_balances_partitions(piled):
    assert (
        max_partition_fraction(
            score_sites_by_region(piled, tallies.count_groups_by_cell(piled))
        )
        < 0.2
    )


@pytest.fixture
def crowd(spark) -> DataFrame:
    """Build a dense cluster of distinct locations within thirty metres of each other."""
    return spark.range(ROWS).selectExpr(
        "40 + id % 200 / 1e6 latitude", "9 + id div 200 / 1e6 longitude"
    )


@pytest.fixture
def pair_shares(spark, monkeypatch) -> Iterator[list[float]]:
    """Record the fraction of output rows in the largest partition of each large spatial join."""

    def join_spy(*args) -> DataFrame:
        pairs_df = join_in_lanes(*args)
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
        if sum(partition_sizes) >= ROWS:
            max_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return pairs_df

    max_fractions = []
    for module in ("nearest", "proximity"):
        monkeypatch.setattr(f"geoevents.operators.{module}.join_in_lanes", join_spy)
    with overriding(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        yield max_fractions


def test_nearest_search_balances_partitions_for_dense_query_points(
    spark, crowd, pair_shares
):
    points_df = spark.range(900).selectExpr(
        "30 + id % 30 * 0.7D latitude", "id div 30 * 0.7D longitude"
    )
    index = NearestIndex(
        points_df.withColumn("point", point_in_space()),
        1,
        leaf_points=8,
        max_branches=12,
    )
    assert (
        max_partition_fraction(
            index.search(crowd.withColumn("origin", point_in_space()))
        )
        < 0.2
    )
    assert len(pair_shares) == 3 and max(pair_shares) < 0.25


def test_clustering_balances_partitions_for_dense_voxel(spark, crowd, pair_shares):
    nearby_df = spark.range(3).selectExpr("40.008 + id / 1e4 latitude", "9D longitude")
    assert (
        cluster_by_density(crowd.union(nearby_df))
        .filter(f"cluster_size = {ROWS + 3}")
        .count()
        == ROWS + 3
    )
    assert len(pair_shares) >= 2 and max(pair_shares) < 0.25
