"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The rules tighten together over a grid of levels that is fixed in advance, so every labelled document is a
holdout. For each stratum and level, an exact binomial test checks whether the rules reject more than ``risk`` of
the good documents. Levels are tested in a fixed sequence from the loosest, with a Bonferroni correction across
strata. The guarantee therefore holds simultaneously for all levels that pass, and the best of them can be
selected without further correction. (Based on Angelopoulos et al., "Learn then Test", 2021.)

Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    length,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from geoevents.llm.binomial import binomial_p_value
from geoevents.llm.documents import join_doc_attributes, doc_key, stored
from geoevents.llm.text import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    count_matches,
    extract_matches,
    null_to_empty,
)
from geoevents.operators.joins import join_lookup
from geoevents.operators.projection import sum_where, with_columns_once
from geoevents.operators.scratch import materialize, materialize_with_metrics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
NUM_CUTOFF_LEVELS = 32


class QualityRule(NamedTuple):
    """A rule that rejects a document if the ratio of two of its signals exceeds a cutoff."""

    name: str
    numerator: str
    denominator: str
    loosest: float
    strictest: float

    def score(self) -> Column:
        """Return the signal ratio, or 0 if the denominator is 0."""
        return coalesce(try_divide(self.numerator, self.denominator), lit(0.0))

    def ladder(self) -> Column:
        """Return the cutoff for each level, geometrically spaced from loosest to strictest."""
        factor = (self.strictest / self.loosest) ** (1 / (NUM_CUTOFF_LEVELS - 1))
        return lit([self.loosest * factor**level for level in range(NUM_CUTOFF_LEVELS)])


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", loosest=0.5, strictest=0.02),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_lines", loosest=0.9, strictest=0.3
    ),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", loosest=0.5, strictest=0.3
    ),
    QualityRule("short_words", "n_words", "word_chars", loosest=0.9, strictest=1 / 3),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Add the columns from :func:`compute_quality_signals` and :func:`apply_cutoffs`.

    Cutoffs come from :func:`calibrate_cutoffs`. A null or empty text has no words and is rejected. Null is treated
    as a separate stratum. Duplicate rows get the same result.
    """
    return join_doc_attributes(
        docs,
        _evaluate_quality(docs, labels, stratum, rules, risk, confidence),
        "inner",
        doc_key(stratum),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, unchanged."""
    rejected_docs = _evaluate_quality(
        docs, labels, stratum, rules, risk, confidence
    ).filter("not kept")
    return join_doc_attributes(
        docs, rejected_docs.select("doc_key"), "left_anti", doc_key(stratum)
    )


def compute_quality_signals(docs: DataFrame, stratum: str) -> DataFrame:
    """Compute ``doc_key``, ``stratum`` and the following signals for each row, without a shuffle.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and how many of them duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    - ``base_failed``: true if there are fewer than 50 words, or more than half are repeated.
    """
    df = docs.select(
        doc_key(stratum).alias("doc_key"), col(stratum).alias("stratum"), "text"
    )
    df = with_columns_once(
        df,
        words=extract_matches("text", WORD_PATTERN),
        lines=F.filter(
            split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    )
    df = with_columns_once(df, windows=_sorted_ngrams(col("words")))
    signals = df.select(
        "doc_key",
        "stratum",
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        count_matches("text", SYMBOL_PATTERN).alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_words_in_repeated_ngrams(col("windows"))
        .cast("long")
        .alias("n_repeat_words"),
        size("lines").cast("long").alias("n_lines"),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select ``cutoffs`` per ``stratum``, with the supporting statistics ``n_good``, ``good_rejected`` and ``p_value``.

    With probability ``confidence``, simultaneously across strata, the rules reject at most a fraction ``risk`` of the
    good documents that pass the base checks. Among the levels that pass the binomial test, the one with the fewest
    errors on the labels is selected, with ties resolved to the median level. A stratum is omitted if it has too few
    labels for any level to pass, or if no passing level rejects more bad documents than good ones.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Nulls are ignored, conflicting labels resolve
    to good, and exact duplicates count once, since they are not independent samples.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    rejection_counts, num_strata = materialize_with_metrics(
        _count_rejections_by_level(signals, labels, rules), count_if(col("level") == 0)
    )
    cumulative_window = Window.partitionBy("stratum").orderBy("level")
    valid_levels = (
        rejection_counts.withColumn(
            "p_value", binomial_p_value(col("good_rejected"), col("n_good"), risk)
        )
        .withColumn(
            "proven",
            F.max("p_value").over(cumulative_window) * num_strata <= 1 - confidence,
        )
        .withColumn("gain", col("bad_rejected") - col("good_rejected"))
        .filter("proven and gain > 0")
    )
    tied_levels = sort_array(
        collect_list(
            struct("level", "n_good", "good_rejected", "bad_rejected", "p_value")
        )
    )
    best_levels = (
        valid_levels.groupBy("stratum", "gain")
        .agg(tied_levels[(size(tied_levels) / 2).cast("int")].alias("middle"))
        .groupBy("stratum")
        .agg(max_by("middle", "gain").alias("best"))
        .select("stratum", "best.*")
    )
    return best_levels.withColumn(
        "cutoffs",
        struct(*(rule.ladder()[col("level")].alias(rule.name) for rule in rules)),
    )


def apply_cutoffs(
    signals: DataFrame,
    calibration: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add ``kept`` and the failed rule names in ``broken_rules``. Strata without cutoffs get only the base checks."""
    cutoffs = calibration.selectExpr("stratum as calibrated", "cutoffs")
    failed_rules = array_compact(
        array(
            *(
                when(rule.score() > col("cutoffs")[rule.name], rule.name)
                for rule in rules
            )
        )
    )
    return signals.join(
        cutoffs, col("stratum").eqNullSafe(col("calibrated")), "left"
    ).select(
        *signals.columns,
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("broken_rules"),
    )


@stored
def _evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    rules: Sequence[QualityRule],
    risk: float,
    confidence: float,
) -> DataFrame:
    signals = materialize(compute_quality_signals(docs, stratum).distinct())
    return apply_cutoffs(
        signals,
        materialize(calibrate_cutoffs(signals, labels, rules, risk, confidence)),
        rules,
    ).drop("stratum")


def _count_rejections_by_level(
    signals: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count the texts labelled good, and the good and bad texts rejected, per stratum and level."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    scored_docs = signals.filter("not base_failed").select(
        "stratum",
        "doc_key.doc_id",
        "doc_key.hash",
        array_min(array(*map(_count_levels_passed, rules))).alias("passed"),
    )
    histogram = (
        join_lookup(scored_docs, doc_labels, ["doc_id"], "inner")
        .groupBy("stratum", "passed", "hash")
        .agg(F.max("good").alias("good"))
        .groupBy("stratum", "passed", "good")
        .count()
    )
    is_good = col("good")
    is_rejected = col("level") >= col("passed")
    return (
        histogram.withColumn(
            "level", explode(sequence(lit(0), lit(NUM_CUTOFF_LEVELS - 1)))
        )
        .groupBy("stratum", "level")
        .agg(
            sum_where(is_good, "count").alias("n_good"),
            sum_where(is_good & is_rejected, "count").alias("good_rejected"),
            sum_where(~is_good & is_rejected, "count").alias("bad_rejected"),
        )
    )


def _count_levels_passed(rule: QualityRule) -> Column:
    return size(F.filter(rule.ladder(), lambda cutoff: rule.score() <= cutoff))


def _sorted_ngrams(words: Column) -> Column:
    """Return the word n-grams with their start index (``place``), sorted so that duplicates are adjacent."""
    num_ngrams = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    shifted_words = (
        F.slice(words, offset + 1, num_ngrams).alias(f"word_{offset}")
        for offset in range(REPEAT_WINDOW)
    )
    return sort_array(
        arrays_zip(
            *shifted_words,
            F.slice(sequence(lit(0), num_ngrams), 1, num_ngrams).alias("place"),
        )
    )


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        is_equal = index > 0
        for offset in reversed(range(REPEAT_WINDOW)):
            is_equal &= (
                ngrams[index][f"word_{offset}"] == ngrams[index - 1][f"word_{offset}"]
            )
        return is_equal

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                ngrams[index - lag]["place"] + offset
                for lag in (0, 1)
                for offset in range(REPEAT_WINDOW)
            )
        )

    duplicate_indices = F.filter(sequence(lit(0), size(ngrams) - 1), equals_previous)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )
