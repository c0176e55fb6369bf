"""Tests for suffix arrays and repeated substring removal against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from geoevents.llm import repeats
from geoevents.llm.queries import repeated_passages
from geoevents.llm.repeats import find_repeats, remove_repeats
from geoevents.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    check_passthrough_and_collect,
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def find_repeated_spans(texts: list[str | None], length: int) -> list[tuple]:
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    spans = []
    for content in contents:
        repeat_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans.append(tuple(match.span() for match in re.finditer(b"x+", repeat_mask)))
    return spans


def assert_finds_all_repeats(spark, rows: list[tuple], length: int, **options) -> None:
    result_df = find_repeats(
        documents(spark, rows).withColumn("spans", lit("replaced")), length, **options
    )
    actual = Counter(
        (doc_id, tuple((span["start"], span["end"]) for span in spans))
        for doc_id, spans in check_passthrough_and_collect(result_df, "doc_id", "spans")
    )
    assert actual == Counter(
        zip(
            (row[0] for row in rows),
            find_repeated_spans([row[1] for row in rows], length),
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 6),
    st.lists(st.integers(1, 200), max_size=20),
)
def test_suffix_array_and_lcp_match_brute_force(pattern, repeat_count, tail):
    symbols = pattern * repeat_count + tail + [0]
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    suffix_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert compute_permuted_lcp(np.array(symbols), suffix_array)[
        suffix_array
    ].tolist() == [0, *expected_lcp]


def test_suffix_array_of_long_text_is_sorted():
    text = np.append(np.tile(np.random.default_rng(0).integers(1, 4, 100_000), 3), 0)
    suffix_array = build_suffix_array(text)
    rank = np.append(np.argsort(suffix_array), -1)
    assert np.all(
        np.diff(text[suffix_array] * (len(text) + 1) + rank[suffix_array + 1]) > 0
    )


def test_repeats_in_edge_case_rows_match_brute_force(spark):
    passage = prose(1, 100).encode("ascii", "ignore").decode()
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        f"[{passage[300:499]}]",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "cd" * 101,
        "z" * 70_000,
        f"{prose(2, 50)}, {prose(3, 9)}; {prose(2, 50)}",
    ]
    texts += [
        prose(4, 60),
        prose(4, 60)[:150],
        prose(4, 60)[150:300],
        prose(9100, 30_000)[28_500:30_000],
    ]
    assert_finds_all_repeats(spark, [*enumerate(texts), *edge_case_rows()], 200)


@pytest.mark.parametrize("length", [1, 13])
def test_short_repeats_in_random_text_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(60)]
    assert_finds_all_repeats(spark, [*enumerate(texts), (99, "aqb")], length)


def test_shards_stay_within_size_limit_when_all_documents_share_a_passage(
    spark, spread_out, monkeypatch
):
    max_group_sizes = []

    def map_groups_spy(df, key, *args):
        max_group_sizes.extend(
            df.groupBy(key)
            .agg(F.sum(F.length("content")).alias("n"))
            .agg(F.max("n"))
            .first()
        )
        return map_whole_groups(df, key, *args)

    map_whole_groups = repeats.map_whole_groups
    monkeypatch.setattr(repeats, "map_whole_groups", map_groups_spy)
    long_passage = prose(1, 12)
    short_passage = prose(2, 5)[:32]
    texts = [
        f"{prose(n, 8)}{long_passage}{prose(n + 200, 8)}{short_passage}{prose(n + 400, 8)}"
        for n in range(9, 200)
    ]
    assert_finds_all_repeats(spark, list(enumerate(texts)), 40, shard_bytes=2000)
    assert len(max_group_sizes) > 1 and max(filter(None, max_group_sizes)) <= 2000


def test_remove_repeats_preserves_utf8_boundaries_and_unique_texts(spark):
    # In UTF-8, é and ũ end in the same byte, and é and è start with the same byte.
    rows = [
        (1, f"one é{prose(1, 50)}é two"),
        (2, f"three ũ{prose(1, 50)}è four"),
        (3, prose(3, 50)),
        (4, None),
    ]
    cleaned = dict(
        check_passthrough_and_collect(
            remove_repeats(documents(spark, rows)), "doc_id", "text"
        )
    )
    assert cleaned == {1: "one  two", 2: "three  four", 3: prose(3, 50), 4: None}


def test_repeated_passages_query_hashes_deduplicated_sample_documents(
    spark, sample_corpus
):
    rows = read_sample_rows(sample_corpus)
    expected = []
    for (doc_id, text), spans in zip(
        rows, find_repeated_spans([text for _, text in rows], 200)
    ):
        remaining = bytearray(text.encode())
        size = len(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert collect_sorted_rows(repeated_passages(spark, sample_corpus)) == expected


def test_empty_input_returns_no_repeats(spark):
    assert_finds_all_repeats(spark, [], 200)
