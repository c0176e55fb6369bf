"""Tests that winnowing agrees with a reference implementation and meets its match guarantee."""

import random
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import lit

from geoevents.llm.winnowing import (
    CHARACTER_PATTERN,
    find_earlier_matches,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
)
from geoevents.operators.projection import create_literal_df
from tests.llm.corpus import (
    check_passthrough_and_collect,
    documents,
    edge_case_rows,
    prose,
    split_words,
)
from tests.support import get_physical_plan


def compute_winnowing_fingerprints(
    tokens: list[str], k: int, window: int
) -> list[dict]:
    def compute_signed_hash(kgram: list[int]) -> int:
        value = reduce(
            lambda acc, token_hash: (acc << 1 | acc >> 63) % 2**64 ^ token_hash,
            kgram,
            0,
        )
        return value - (value >> 63 << 64)

    if not tokens:
        return []
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), seed=42) for token in tokens]
    hashes = [
        compute_signed_hash(token_hashes[i : i + k])
        for i in range(max(len(token_hashes) - k + 1, 1))
    ]
    windows = (
        range(i, min(i + window, len(hashes)))
        for i in range(max(len(hashes) - window + 1, 1))
    )
    selected_positions = {
        min(positions, key=lambda i: (hashes[i], -i)) for positions in windows
    }
    return [{"position": i, "hash": hashes[i]} for i in sorted(selected_positions)]


@pytest.mark.parametrize("k, window", [(4, 8), (1, 1), (2, 5), (64, 3)])
def test_fingerprints_match_reference_implementation(spark, k, window):
    rng = random.Random(0)
    texts_with_hash_ties = [
        " ".join(rng.choices("ab", k=length)) for length in range(80)
    ] + ["a " * 30]
    rows = [*enumerate(texts_with_hash_ties), *edge_case_rows()]
    result_df = fingerprint_documents(
        documents(spark, rows).withColumn("fingerprint", lit("replaced")), k, window
    )
    actual = check_passthrough_and_collect(result_df, "text", "fingerprint")
    assert len(actual) == len(rows) and not any(
        node in get_physical_plan(result_df) for node in ("Exchange", "Python")
    )
    for text, fingerprints in actual:
        assert fingerprints == compute_winnowing_fingerprints(
            split_words(text), k, window
        )


def test_detects_all_eleven_word_overlaps_and_no_three_word_overlaps(spark):
    source_words = prose(0, 400).split()
    rows = [(0, " ".join(source_words)), (None, " ".join(source_words)), (1000, None)]
    for doc_id in range(1, 300):
        shared_words = source_words[doc_id : doc_id + (11 if doc_id % 2 else 3)]
        rows.append(
            (
                doc_id,
                " ".join([prose(doc_id, 20), *shared_words, prose(doc_id + 300, 20)]),
            )
        )
    matches = find_earlier_matches(documents(spark, rows)).collect()
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    for doc_id, position, first_doc_id, first_position in matches:
        assert (
            doc_id % 2
            and words_by_doc[doc_id][position:][:4]
            == words_by_doc[first_doc_id][first_position:][:4]
        )
    assert {row.doc_id for row in matches if row.first_doc_id == 0} == set(
        range(1, 300, 2)
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text, other = ("".join(prose(seed, 1000).split()) for seed in (1, 2))
    pairs = [
        (text, text),
        (None, ""),
        (text[:4000], text[:2000] + other[:2000]),
        (text, other),
        (text, None),
    ]
    fingerprints = (
        fingerprint(column, k=12, window=10, token=CHARACTER_PATTERN) for column in "ab"
    )
    actual = (
        create_literal_df(spark, pairs, "a string, b string")
        .select(jaccard_similarity(*fingerprints))
        .collect()
    )
    assert [value for (value,) in actual] == [
        1,
        1,
        pytest.approx(1 / 3, abs=0.03),
        0,
        0,
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        check_passthrough_and_collect(
            fingerprint_documents(documents(spark, [])), "fingerprint"
        )
        == []
    )
