"""Tell a record's category from its name and description, with multinomial naive Bayes.

Training is a word count and prediction is a join and a sum. Written that way, both stay in
generated code, which is several times faster than building a feature vector per record.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    log,
    pmod,
    split,
    when,
)

from geoevents.functions.categories import KNOWN_CATEGORIES
from geoevents.learning.words import words
from geoevents.operators.projection import sum_where
from geoevents.operators.scratch import materialize_with_metrics
from geoevents.plans.records import categorise_records

# Words are hashed, so the model stays small enough to broadcast however large the vocabulary grows.
WORD_BUCKETS = 2**17

_SMOOTHING = 0.1

# Every text gets this mark once, in a bucket of its own, which thus counts the records and carries the prior.
_RECORD_SENTINEL = " "
_PRIOR_BUCKET = -1

# Evidence is kept in whole millionths of a nat, so its sum doesn't depend on the order of the words.
_EVIDENCE_SCALE = 1_000_000


@dataclass(frozen=True)
class CategoryModel:
    """The ``categories`` seen in training, and per word ``bucket`` a column with its evidence for each."""

    categories: Sequence[str]
    evidence: DataFrame

    def predict(self, records: DataFrame, key: Sequence[str]) -> DataFrame:
        """``predicted_category`` and its ``confidence`` for each record, which ``key`` has to identify."""
        if not self.categories:
            return records.selectExpr(
                *key, "string(null) as predicted_category", "0D as confidence"
            )
        marked = array_append(words(_record_text()), _RECORD_SENTINEL)
        scored = (
            records.select(*key, explode(marked).alias("word"))
            .join(broadcast(self.evidence), _word_bucket() == col("bucket"))
            .groupBy(*key)
            .agg(array(*map(F.sum, self.categories)).alias("scores"))
            .withColumn("best", array_max("scores"))
        )
        winner = get(
            lit(list(self.categories)), expr("int(array_position(scores, best)) - 1")
        )
        odds = expr(
            f"aggregate(scores, 0D, (total, score) -> total + exp((score - best) / {_EVIDENCE_SCALE}))"
        )
        return scored.select(
            *key, winner.alias("predicted_category"), (1 / odds).alias("confidence")
        )


def train_category_model(records: DataFrame) -> CategoryModel:
    """Learn from the records with a known category, in one pass over their texts.

    Texts are first cut at spaces, which is cheap. The pieces repeat a great deal, so they are
    counted before the slower split into words.
    """
    piece = col("piece")
    counts, vocabulary, *totals = materialize_with_metrics(
        categorise_records(records, KNOWN_CATEGORIES)
        .select(
            "category",
            explode(array_append(split(_record_text(), " "), _RECORD_SENTINEL)).alias(
                "piece"
            ),
        )
        .groupBy("category", piece)
        .count()
        .withColumn(
            "word",
            explode(
                when(piece == _RECORD_SENTINEL, array(piece)).otherwise(words(piece))
            ),
        )
        .groupBy(_word_bucket().alias("bucket"))
        .agg(
            *(
                sum_where(col("category") == name, "count").alias(name)
                for name in KNOWN_CATEGORIES
            )
        ),
        count("*"),
        *(
            sum_where(counted, name)
            for name in KNOWN_CATEGORIES
            for counted in (_is_prior(), ~_is_prior())
        ),
    )
    evidence = {}
    for name, record_count, word_count in zip(
        KNOWN_CATEGORIES, totals[::2], totals[1::2]
    ):
        if record_count:
            likelihood = log(
                (col(name) + _SMOOTHING) / (word_count + _SMOOTHING * vocabulary)
            )
            nats = when(_is_prior(), math.log(record_count)).otherwise(likelihood)
            evidence[name] = (nats * _EVIDENCE_SCALE).cast("bigint").alias(name)
    return CategoryModel(list(evidence), counts.select("bucket", *evidence.values()))


def _record_text() -> Column:
    return concat_ws(" ", "name", "description")


def _word_bucket() -> Column:
    return when(col("word") == _RECORD_SENTINEL, _PRIOR_BUCKET).otherwise(
        pmod(F.hash("word"), WORD_BUCKETS)
    )


def _is_prior() -> Column:
    return col("bucket") == _PRIOR_BUCKET
