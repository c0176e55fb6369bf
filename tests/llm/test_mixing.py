"""Tests for source mixing: target sizes, epochs and weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from geoevents.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from geoevents.llm.queries import source_mix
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

WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            name: (
                2 * sizes[name]
                if name in capped
                else remaining_budget * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_query_meets_each_target_within_half_a_document(spark, sample_corpus):
    sizes = Counter()
    for source, text in read_sample_rows(sample_corpus, "source", "text"):
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(
        sizes,
        {source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    result = source_mix(spark, sample_corpus).collect()
    assert len(result) == len(read_sample_rows(sample_corpus))
    for source, target in targets.items():
        rows = [row for row in result if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = int(target // sizes[source])
        assert all(
            row.taken in (epochs * row.size, min(epochs + 1, 2) * row.size)
            for row in rows
        )


def test_sampling_probability_follows_quality_weight(spark):
    docs = documents(spark, [(doc_id, "word", None, "web") for doc_id in range(20_000)])
    quality = expr("array(1, 4, 0, null)[int(doc_id % 4)]")
    mix = mix_sources(
        docs,
        create_literal_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA),
        MixConfig(budget=0.1),
        quality=quality,
    )
    sample_counts = Counter(
        doc_id % 4 for (doc_id,) in check_passthrough_and_collect(mix, "doc_id")
    )
    assert sample_counts.total() == 2000 and sample_counts.keys() == {0, 1}
    # A sampling key exceeds the threshold with probability exp(-weight * threshold).
    assert 1 - sample_counts[1] / 5000 == pytest.approx(
        (1 - sample_counts[0] / 5000) ** 4, abs=0.04
    )


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark, spread_out):
    rows = [(doc_id, text, None, None) for doc_id, text in edge_case_rows()]
    rows += [
        (doc_id, prose(doc_id, 500), None, "unweighted" if doc_id < 3 else "web")
        for doc_id in range(60)
    ]
    rows += [(100, " ", None, "blank")]
    weights = create_literal_df(
        spark,
        [(None, 9.0), ("web", 1.0), ("blank", 1.0), ("absent", 5.0)],
        WEIGHTS_SCHEMA,
    )
    plan_df = plan_mix(
        documents(spark, rows).withColumn("size", lit("replaced")), weights
    )
    plan_rows = check_passthrough_and_collect(
        plan_df, "doc_id", "text", "source", "size", "copies"
    )
    assert len(plan_rows) == len(rows)
    assert {(source, copies) for *_, source, size, copies in plan_rows if size} == {
        (None, 2),
        ("unweighted", 0),
        ("web", 1),
        ("web", 2),
    }
    assert not any(copies for *_, size, copies in plan_rows if not size)
    mixed = mix_sources(documents(spark, rows[::-1]).repartition(5), weights)
    expected = Counter(
        (doc_id, text) for doc_id, text, *_, copies in plan_rows for _ in range(copies)
    )
    assert Counter(check_passthrough_and_collect(mixed, "doc_id", "text")) == expected


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", None, source) for source in ("b", None, "é", "B", "", "b")]
    )
    assert collect_sorted_rows(assign_round_robin_weights(docs, (3, 1, 2))) == [
        (None, 1),
        ("", 3),
        ("B", 1),
        ("b", 2),
        ("é", 3),
    ]


def test_empty_input_returns_empty_mix_plan(spark):
    docs = documents(spark, [])
    assert (
        check_passthrough_and_collect(
            plan_mix(docs, assign_round_robin_weights(docs, (1,))), "taken"
        )
        == []
    )
