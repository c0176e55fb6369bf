"""Mix data sources to target weights using weighted sampling without replacement.

Each source's target is filled with full epochs first. For the remainder, each document gets an exponentially
distributed sort key divided by its quality weight, and documents are selected in key order until their cumulative
size reaches the remaining target. (Based on Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006.) Only sizes and keys are sorted, across partitions, so no source has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from geoevents.llm.documents import (
    join_doc_attributes,
    doc_key,
    unique_column_name,
    stored,
)
from geoevents.llm.text import SYMBOL_PATTERN, WORD_PATTERN, count_matches
from geoevents.operators.ordering import with_running_total_and_lead, assign_row_numbers
from geoevents.operators.projection import sum_where
from geoevents.operators.scratch import materialize, materialize_with_metrics

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is a multiple of the total input size; ``max_epochs`` caps the copies per document."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be at least 1"
            )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig = MixConfig(),
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Add the sampling plan columns ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (sampled size).

    ``weights`` has ``source`` and ``weight`` columns. The budget is allocated to sources by weight, and any amount
    a source cannot supply within ``max_epochs`` is redistributed to the others. Each source's total is within half
    a document of its target. ``size`` defaults to the word count and ``quality`` to :func:`prose_weight`.

    Null is treated as a separate source. Sources without a positive weight and documents without a positive size
    are never sampled. Documents without a positive quality are sampled last. Duplicate rows are sampled together
    as one document, and ties on the sort key are broken by ID. The result is deterministic for a given input and seed.
    """
    return join_doc_attributes(
        docs,
        _compute_sample_counts(docs, weights, recipe, size, quality),
        "inner",
        doc_key("source"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig = MixConfig(),
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Return each row unchanged, repeated according to the ``copies`` computed by :func:`plan_mix`."""
    copies_col = unique_column_name(docs, "copies")
    sample_counts = _compute_sample_counts(docs, weights, recipe, size, quality).filter(
        "copies > 0"
    )
    sampled_docs = join_doc_attributes(
        docs,
        sample_counts.select("doc_key", col("copies").alias(copies_col)),
        "inner",
        doc_key("source"),
    )
    return sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(copies_col)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    sources, _ = assign_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        (col("place") % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def prose_weight(text: Column | str) -> Column:
    """Return a quality weight that decreases with symbol density: 1 with no symbols, 0.5 if 2% of bytes are symbols."""
    return try_divide(
        octet_length(text),
        octet_length(text) + 50 * count_matches(text, SYMBOL_PATTERN),
    )


@stored
def _compute_sample_counts(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig,
    size: Column | None,
    quality: Column | None,
) -> DataFrame:
    row_metrics = docs.select(
        doc_key("source").alias("doc_key"),
        struct("source").alias("origin"),
        greatest(
            count_matches("text", WORD_PATTERN) if size is None else size.cast("long"),
            lit(0),
        ).alias("size"),
        _positive_or_null(prose_weight("text") if quality is None else quality).alias(
            "quality"
        ),
    )
    doc_metrics = materialize(
        row_metrics.groupBy("doc_key", "origin").agg(
            F.max("size").alias("size"),
            (F.max("size") * count("*")).alias("mass"),
            F.max("quality").alias("quality"),
        )
    )
    random_bits = shiftrightunsigned(
        xxhash64(lit(recipe.seed), "doc_key"), 64 - _MANTISSA_BITS
    )
    exponential = -ln((random_bits + 1) / 2.0**_MANTISSA_BITS)
    keyed_docs = doc_metrics.withColumn(
        "key", coalesce(exponential / col("quality"), lit(float("inf")))
    )
    running_totals = with_running_total_and_lead(
        keyed_docs, "origin", ["key", "doc_key"], tally=col("mass"), carried=col("key")
    )

    full_epochs = floor(try_divide("target", "source_size"))
    in_partial_epoch = col("running_total") - col("mass") / 2 <= col(
        "target"
    ) - full_epochs * col("source_size")
    copies = (
        when(col("size") > 0, full_epochs + in_partial_epoch.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return running_totals.join(
        _compute_source_targets(doc_metrics, weights, recipe), "origin"
    ).select(
        "doc_key",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
    )


def _compute_source_targets(
    doc_metrics: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Compute ``source_size`` and ``target`` for each ``origin``.

    Uses water-filling: the target per unit of weight increases until no additional source reaches its capacity.
    """
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum(_positive_or_null(col("weight"))).alias("weight")
    )
    source_sizes = doc_metrics.groupBy("origin").agg(F.sum("mass").alias("source_size"))
    sources, total_size = materialize_with_metrics(
        source_sizes.join(source_weights, "origin", "left").fillna(0.0, "weight"),
        F.sum("source_size"),
    )
    capacity = col("source_size") * float(recipe.max_epochs)
    target_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = col("weight") * target_per_weight >= capacity
        capped_count, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            sum_where(is_capped, capacity),
            sum_where(~is_capped, "weight"),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.select(
                "origin",
                "source_size",
                least(col("weight") * target_per_weight, capacity).alias("target"),
            )
        target_per_weight = max(
            target_per_weight,
            (recipe.budget * total_size - capped_size) / uncapped_weight,
        )
        prev_capped_count = capped_count


def _positive_or_null(column: Column) -> Column:
    """Return the value as a double if it is positive and finite, otherwise null."""
    value = column.cast("double")
    return when((value > 0) & (value < float("inf")), value)
