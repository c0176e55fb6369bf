"""Category diversity within regions and similarity between regions, both computed from the profile mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, sqrt, struct, zeroifnull

from geoevents.functions.ratios import percentage
from geoevents.functions.risk import has_min_support
from geoevents.operators.joins import join_lookup
from geoevents.operators.ordering import top_n, top_n_per_group
from geoevents.operators.projection import sum_where
from geoevents.operators.scratch import materialize


def compute_category_diversity(profile: DataFrame) -> DataFrame:
    """Return the top category and ``diversity`` of each region that meets minimum support.

    Diversity is the effective number of categories (inverse Simpson index).
    """
    count = col("event_count")
    total = F.sum("event_count")
    return (
        profile.groupBy("region")
        .agg(
            total.alias("total_count"),
            F.count("*").alias("category_count"),
            F.min(struct(-count, "category_name"))["category_name"].alias(
                "leading_category"
            ),
            percentage(F.max(count), total).alias("leading_pct"),
            (total**2 / F.sum(count**2)).alias("diversity"),
        )
        .filter(has_min_support())
    )


def find_similar_regions(
    profile: DataFrame, num_regions: int = 20, num_matches: int = 5
) -> DataFrame:
    """Find the closest matches by cosine similarity for each of the top ``num_regions`` regions by event count.

    Only regions that meet minimum support are compared. The top regions are pivoted into weight columns with one row
    per category, so a single aggregation computes all dot products without shuffling region pairs.
    """
    profile = materialize(profile.select("region", "category_name", "event_count"))
    count = col("event_count").cast("double")
    region_aggregates = [
        F.sum("event_count").alias("total_count"),
        F.sum(count * count).alias("square"),
    ]
    ranks = range(1, num_regions + 1)

    eligible_regions = (
        profile.groupBy("region").agg(*region_aggregates).filter(has_min_support())
    )
    top_regions = broadcast(
        materialize(
            top_n(eligible_regions, [desc("total_count"), "region"], num_regions)
        )
    )
    weights = (
        profile.join(top_regions, "region")
        .groupBy("category_name")
        .agg(
            *(
                sum_where(col("position") == rank, count).alias(f"weight_{rank}")
                for rank in ranks
            )
        )
    )
    dot_products = array(
        *(zeroifnull(F.sum(count * col(f"weight_{rank}"))) for rank in ranks)
    )
    candidates = (
        join_lookup(profile, weights, ["category_name"])
        .groupBy("region")
        .agg(*region_aggregates, dot_products.alias("dots"))
        .filter(has_min_support())
        .selectExpr(
            "region as similar_region",
            "total_count as similar_count",
            "square as similar_square",
            "posexplode(dots) as (slot, dot)",
        )
    )
    cosine = col("dot") / sqrt(col("square") * col("similar_square"))
    scored = (
        candidates.join(top_regions, col("position") == col("slot") + 1)
        .filter("region != similar_region")
        .select(
            "region",
            "similar_region",
            "similar_count",
            F.round(cosine, 6).alias("similarity"),
        )
    )
    top_matches = top_n_per_group(
        scored, ["region"], [desc("similarity"), "similar_region"], num_matches
    )
    return top_matches.select(
        "region", "position", "similar_region", "similar_count", "similarity"
    )
