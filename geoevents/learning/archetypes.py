"""Cluster regions into archetypes by their category distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    get,
    lit,
    sqrt,
    zip_with,
)

from geoevents.functions.categories import KNOWN_CATEGORIES
from geoevents.functions.grid import CELL, cell_label
from geoevents.functions.risk import has_min_support
from geoevents.operators.concurrency import run_concurrently
from geoevents.operators.ordering import top_n
from geoevents.operators.scratch import materialize_with_metrics
from geoevents.plans.tallies import count_of

NUM_ARCHETYPES = 5
NUM_RESTARTS = 8


def cluster_regions(
    cell_counts: DataFrame,
    num_archetypes: int = NUM_ARCHETYPES,
    num_restarts: int = NUM_RESTARTS,
) -> DataFrame:
    """Run k-means on category shares to get each rated region's ``archetype`` and ``distance`` to its centroid.

    The records are scanned once. Training runs on the materialized profiles, one per region.
    """
    total = F.sum("event_count")
    shares = array(*(count_of(category) / total for category in KNOWN_CATEGORIES))
    profiles = (
        cell_counts.groupBy(*CELL)
        .agg(total.alias("total_count"), shares.alias("profile"))
        .filter(has_min_support())
    )
    # Initial centroids are sampled in row order, so sorting makes the result deterministic for a given seed.
    regions, has_distinct_profiles = materialize_with_metrics(
        profiles.sortWithinPartitions(*CELL), F.min("profile") < F.max("profile")
    )
    if has_distinct_profiles:
        regions = regions.withColumn("features", array_to_vector(col("profile")))
        labelled = _add_archetype_and_distance(
            _fit_best_kmeans(regions, num_archetypes, num_restarts).transform(regions),
            num_archetypes,
        )
    else:
        labelled = regions.withColumns({"archetype": lit(0), "distance": lit(0.0)})
    return labelled.select(
        cell_label().alias("region"), "total_count", "archetype", "distance"
    )


def _add_archetype_and_distance(clustered: DataFrame, num_archetypes: int) -> DataFrame:
    """Number clusters by size and add the distance to the cluster mean, which the model's centres only approximate."""
    centroid = array(
        *(avg(get("profile", index)) for index in range(len(KNOWN_CATEGORIES)))
    )
    centroids = clustered.groupBy("cluster").agg(
        centroid.alias("mean"), count("*").alias("size")
    )
    ranked = top_n(centroids, [desc("size"), "mean"], num_archetypes)
    squared_diffs = zip_with("profile", "mean", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    output_columns = {"archetype": col("position") - 1, "distance": distance}
    return clustered.join(broadcast(ranked), "cluster").withColumns(output_columns)


def _fit_best_kmeans(
    regions: DataFrame, num_archetypes: int, num_restarts: int
) -> KMeansModel:
    """Fit several restarts concurrently and return the lowest-cost model, since k-means only finds a local optimum."""
    estimators = (
        KMeans(
            k=num_archetypes,
            predictionCol="cluster",
            seed=seed,
            initSteps=num_archetypes - 1,
            maxIter=100,
            tol=1e-3,
        )
        for seed in range(num_restarts)
    )
    models = run_concurrently(
        regions.sparkSession,
        [partial(estimator.fit, regions) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
