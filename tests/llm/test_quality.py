"""Tests for quality signals against a brute-force reference, and for the risk bound of calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from geoevents.llm.binomial import binomial_p_value
from geoevents.llm.quality import QualityRule, apply_quality_rules, calibrate_cutoffs
from geoevents.llm.queries import quality_verdicts
from geoevents.llm.tables import SCHEMAS
from geoevents.operators.projection import create_literal_df
from tests.llm.corpus import (
    check_passthrough_and_collect,
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_quality_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_low_quality_text(seed: int) -> str:
    return prose(seed, 60).replace(" ", " | ")


def test_signals_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    repetitive = [
        "a a a",
        "a a a a",
        "a b c d a b c",
        "x\n \nx\n \nx \nx\r\n",
        "spam " * 30_000,
        "ab c d a bc d",
    ]
    borderline = [
        prose(1, 49),
        prose(1, 50),
        f"{prose(2, 15)} {prose(3, 30)} {prose(2, 15)}",
        generate_low_quality_text(4),
    ]
    rows = [*edge_case_rows(), *enumerate(repetitive + borderline)]
    docs = documents(spark, rows).withColumn("kept", lit("replaced"))
    result = apply_quality_rules(docs, create_literal_df(spark, [], SCHEMAS["labels"]))
    expected = [
        (doc_id, *compute_quality_signals(text), not compute_quality_signals(text)[-1])
        for doc_id, text in rows
    ]
    assert Counter(
        check_passthrough_and_collect(result, "doc_id", *SIGNALS, "kept")
    ) == Counter(expected)


def test_cutoffs_are_calibrated_per_stratum(spark):
    good_texts = {
        "prose": [prose(seed, 60) for seed in range(120)],
        None: [prose(seed, 61) for seed in range(120)],
        "tables": [generate_low_quality_text(seed) for seed in range(120)],
        "few labels": [prose(seed, 62) for seed in range(70)],
        "one text": [prose(0, 63)] * 120,
    }
    labelled = [(text, lang, 1) for lang, texts in good_texts.items() for text in texts]
    labelled += [
        (generate_low_quality_text(1000 + seed), lang, 0)
        for lang in good_texts
        for seed in range(10)
    ]
    rows = [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(labelled)]
    labels = [(doc_id, quality) for doc_id, (*_, quality) in enumerate(labelled)] + [
        (None, 1),
        (0, None),
        (0, 0),
    ]
    for lang in good_texts:
        rows += [
            (-1, generate_low_quality_text(5000), lang),
            (-2, prose(5000, 60), lang),
        ]
    result = apply_quality_rules(
        documents(spark, rows), create_literal_df(spark, labels, SCHEMAS["labels"])
    )
    rejected = collect_sorted_rows(
        result.filter("doc_id < 0 and not kept"), "lang", "doc_id", "broken_rules"
    )
    assert rejected == [(None, -1, ["symbols"]), ("prose", -1, ["symbols"])]


def test_false_rejection_rate_stays_within_risk_bound_per_stratum(spark):
    # Good documents score uniformly in [0, 1], so each cutoff's true false rejection rate is known.
    # Bad documents score above 0.7, which favours stricter cutoffs.
    rng = random.Random(1)
    rows = [
        (
            stratum * 1000 + index,
            stratum,
            rng.uniform(0 if index < 500 else 0.7, 1),
            int(index < 500),
        )
        for stratum in range(60)
        for index in range(1000)
    ]
    df = create_literal_df(
        spark, rows, "doc_id bigint, stratum int, score double, quality int"
    )
    scored = df.selectExpr(
        "struct(doc_id, doc_id as hash) as doc_key",
        "stratum",
        "score",
        "1 as one",
        "false as base_failed",
    )
    cutoffs = calibrate_cutoffs(
        scored,
        df,
        [QualityRule("score", "score", "one", loosest=1.0, strictest=0.7)],
        risk=0.1,
    )
    risks = [
        1 - cutoff for (cutoff,) in collect_sorted_rows(cutoffs.select("cutoffs.score"))
    ]
    assert len(risks) == 60 and 0.02 < min(risks) and max(risks) <= 0.1


def test_binomial_tail_is_exact(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 200),
        (20, 500),
        (21, 500),
        (240, 5000),
        (150, 5000),
        (10, 200),
        (0, 0),
    ]
    rate = Fraction(1, 20)
    df = create_literal_df(spark, cases, "failures bigint, trials bigint")
    result = df.withColumn(
        "p", binomial_p_value(col("failures"), col("trials"), float(rate))
    )
    for failures, trials, p_value in result.collect():
        tail = sum(
            math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
            for n in range(failures + 1)
        )
        assert p_value == pytest.approx(
            float(tail) if failures < trials * rate else 1.0, rel=1e-9, abs=0
        )


def test_query_computes_signals_for_every_sample_document(spark, sample_corpus):
    expected = [
        (doc_id, *compute_quality_signals(text))
        for doc_id, text in read_sample_rows(sample_corpus)
    ]
    assert (
        collect_sorted_rows(quality_verdicts(spark, sample_corpus), "doc_id", *SIGNALS)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    result = apply_quality_rules(
        documents(spark, []), create_literal_df(spark, [(1, 1)], SCHEMAS["labels"])
    )
    assert check_passthrough_and_collect(result, "kept") == []
