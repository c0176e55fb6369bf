"""Shortlist candidate regions for tours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    struct,
    when,
)

from geoevents.functions.categories import ATTRACTIONS
from geoevents.functions.grid import CELL, cell_label
from geoevents.functions.risk import indices, has_min_support
from geoevents.operators.joins import join_lookup
from geoevents.operators.scratch import materialize
from geoevents.plans.records import LOCATION_COLUMNS, categorise_records, assign_cells
from geoevents.plans.tallies import count_of, group_counts

_ATTRACTION_BY_COUNT_COLUMN = dict(
    zip(("cave_count", "megalith_count", "spring_count"), ATTRACTIONS)
)

# Number of bits needed for the 10,001 possible risk index values.
_RISK_BITS = 14


def find_regions_with_all_attractions(records: DataFrame) -> DataFrame:
    """Return the cells with caves, megalithic sites and thermal springs, counting their distinct attraction locations."""
    is_attraction = col("category").isin(*ATTRACTIONS)
    location_count = count_distinct(
        *(when(is_attraction, col(name)) for name in LOCATION_COLUMNS)
    )
    category_counts = (
        count_of(category).alias(name)
        for name, category in _ATTRACTION_BY_COUNT_COLUMN.items()
    )
    return (
        assign_cells(categorise_records(records))
        .withColumn("event_count", lit(1))
        .groupBy(*CELL)
        .agg(
            *category_counts,
            location_count.alias("attraction_locations"),
            *group_counts()
        )
        .filter(least(*_ATTRACTION_BY_COUNT_COLUMN) > 0)
        .withColumns(indices())
        .select(
            cell_label().alias("region"),
            *_ATTRACTION_BY_COUNT_COLUMN,
            "attraction_locations",
            "total_count",
            *indices()
        )
    )


def find_pareto_frontier(scores: DataFrame) -> DataFrame:
    """Return the Pareto-optimal cells for low risk, high tourism index and high landmark count.

    Only cells with minimum support are considered. A cell is dominated if and only if a cell with
    no higher risk and no lower tourism index has a greater ``merit``. This needs no pairwise
    comparison: as in a Fenwick tree, any prefix of the risk range is covered by at most 14 aligned
    buckets, and one running maximum over the 10,001 possible tourism indices answers every query
    against a bucket.
    """
    risk = F.round(col("risk_index") * 100).cast("int")
    eligible_cells = materialize(
        scores.filter(has_min_support()).select(
            cell_label().alias("region"),
            "total_count",
            "landmark_count",
            "risk_index",
            "tourism_index",
        )
    )
    merit = struct("landmark_count", "tourism_index", (-risk).alias("safety"))
    cells_by_level = eligible_cells.withColumn("merit", merit).withColumn(
        "bits", explode(lit(list(range(_RISK_BITS))))
    )
    join_keys = ["bits", "band", "tourism_index"]

    def assign_buckets(bucket: Column) -> DataFrame:
        return cells_by_level.withColumn("band", bucket).filter("band % 2 = 0")

    tourism_window = Window.partitionBy("bits", "band").orderBy(desc("tourism_index"))
    bucket_members = assign_buckets(_risk_bucket(risk))
    probes = assign_buckets(_risk_bucket(risk + 1) - 1)
    running_max = (
        bucket_members.unionByName(probes.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("merit").alias("merit"))
        .select(*join_keys, F.max("merit").over(tourism_window).alias("best_merit"))
    )
    # Spark's size estimate ignores the per-bucket fan-out, so hint a sort-merge join to prevent an automatic broadcast.
    dominated = join_lookup(
        probes.hint("merge"), running_max, join_keys, "inner"
    ).filter("best_merit > merit")
    return eligible_cells.join(
        dominated.select("region").distinct(), "region", "left_anti"
    )


def _risk_bucket(risk: Column) -> Column:
    return call_function("shiftright", risk, col("bits"))
