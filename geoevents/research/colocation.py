"""Find categories that co-occur in cells more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from geoevents.functions.grid import CELL
from geoevents.operators.joins import join_lookup
from geoevents.operators.scratch import materialize

MIN_SUPPORT_PCT = 1


def find_frequent_itemsets(
    cell_counts: DataFrame, min_support_pct: float = MIN_SUPPORT_PCT
) -> DataFrame:
    """Return the category pairs and triples that meet the minimum support across cells, with their ``lift``.

    Itemsets are built level by level as in Apriori (Agrawal and Srikant, 1994): only frequent
    categories form pairs, and only frequent pairs form triples. This avoids combining the many rare
    spellings in a dense cell. Cells with the same categories are collapsed into one weighted basket.
    """
    cell_categories = materialize(cell_counts.select(*CELL, "category_name").distinct())
    total_cells = cell_categories.select(*CELL).distinct().count()
    is_frequent = col("cell_count") * 100 >= total_cells * min_support_pct

    frequent_items = (
        cell_categories.groupBy("category_name")
        .agg(count("*").alias("cell_count"))
        .filter(is_frequent)
    )
    item = struct("category_name", (col("cell_count") / total_cells).alias("share"))
    baskets = materialize(
        join_lookup(cell_categories, frequent_items, ["category_name"], "inner")
        .groupBy(*CELL)
        .agg(sort_array(collect_list(item)).alias("unused"))
        .groupBy("unused")
        .agg(count("*").alias("cells"))
    )

    def count_and_prune(candidates: DataFrame, *item_columns: str) -> DataFrame:
        return (
            candidates.groupBy(*item_columns)
            .agg(F.sum("cells").alias("cell_count"))
            .filter(is_frequent)
        )

    candidate_pairs = _extend_itemsets(_extend_itemsets(baskets, "a"), "b")
    pairs = count_and_prune(candidate_pairs, "a", "b")
    triples = count_and_prune(
        _extend_itemsets(
            join_lookup(candidate_pairs, pairs, ["a", "b"], "left_semi"), "c"
        ),
        "a",
        "b",
        "c",
    )
    return pairs.unionByName(triples, allowMissingColumns=True).select(
        *(col(f"{name}.category_name").alias(f"category_{name}") for name in "abc"),
        "cell_count",
        (col("cell_count") / total_cells / _expected_support()).alias("lift"),
    )


def _extend_itemsets(baskets: DataFrame, item_column: str) -> DataFrame:
    """Return one row per one-item extension. Only later items stay in ``unused``, which avoids duplicate itemsets."""
    extended = baskets.select("*", posexplode("unused").alias("place", item_column))
    return extended.withColumn(
        "unused", expr("slice(unused, place + 2, array_size(unused))")
    ).drop("place")


def _expected_support() -> Column:
    return col("a.share") * col("b.share") * coalesce("c.share", lit(1.0))
