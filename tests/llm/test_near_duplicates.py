"""Tests for the Hamming index recall guarantee, tiling, and near-duplicate grouping against a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from geoevents.llm.hamming import SignatureLayout
from geoevents.llm.minhash import minhash_sketch
from geoevents.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from geoevents.llm.queries import near_duplicate_groups
from geoevents.llm.tiles import assign_tiles
from geoevents.operators.projection import create_literal_df
from tests.llm.corpus import (
    check_passthrough_and_collect,
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import find_connected_components, collect_sorted_rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_duplicate_groups(
    rows: list[tuple], min_jaccard_pct: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = tuple(word.encode().lower() for word in split_words(text))
        shingle_sets.append(
            {words[i : i + 5] for i in range(max(len(words) - 4, 1)) if words}
        )
    edges = [(i, i) for i in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= min_jaccard_pct * (
            len(left) + len(right) - overlap
        ):
            edges.append((a, b))
    result = []
    for members in find_connected_components(edges):
        min_doc_id = min(
            (rows[i][0] for i in members if rows[i][0] is not None), default=None
        )
        result += [
            (rows[i][0], len(shingle_sets[i]), min_doc_id, rows[i][0] == min_doc_id)
            for i in members
        ]
    return result


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "two"])
    return " ".join(words)


@pytest.mark.parametrize(
    "layout", [SignatureLayout(16), SignatureLayout(3, symbols=20, bits=1, errors=2)]
)
def test_every_pair_within_max_distance_shares_a_bucket(spark, layout):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, (50, layout.length), np.uint64)
    # Worst case: every chunk except one has one more mismatch than the layout tolerates.
    flip_order = rng.permuted(
        np.tile(np.arange(layout.symbols), (50, layout.chunks, 1)), axis=2
    )
    flip_order[np.arange(50), rng.integers(layout.chunks, size=50)] += 1
    flips = rng.integers(1, 2**layout.bits, hashes.shape, np.uint64) << (
        64 - layout.bits
    )
    left = layout.pack(hashes)
    right = layout.pack(
        hashes ^ flips * (flip_order <= layout.errors).reshape(hashes.shape)
    )
    assert set(layout.distances(left, right)) == {layout.max_distance}
    bucket_dfs = [
        layout.buckets(
            create_literal_df(
                spark, enumerate(side.tolist()), "pair int, signature array<bigint>"
            )
        )
        for side in (left, right)
    ]
    assert (
        bucket_dfs[0].intersect(bucket_dfs[1]).select("pair").distinct().count() == 50
    )


def test_signature_distances_follow_binomial_distribution(spark):
    layout = SignatureLayout.for_similarity(0.85)
    assert layout.miss_chance(0.85) <= 1e-5
    pairs = create_literal_df(
        spark,
        [(prose(seed, 104), prose(seed, 89)) for seed in range(1500)],
        "a string, b string",
    )
    signatures = pairs.select(
        *(minhash_sketch(side, 5, layout)["signature"] for side in "ab")
    ).collect()
    distances = layout.distances(*np.array(signatures).transpose(1, 0, 2))
    assert distances.mean() == pytest.approx(layout.length * 0.15, rel=0.03)
    assert distances.var() == pytest.approx(layout.length * 0.15 * 0.85, rel=0.15)


def test_tiles_are_bounded_and_cover_each_cross_family_pair_once(spark):
    family_by_node = {node: 0 if node < 300 else node // 2 for node in range(360)}
    rows = [(1, node, family_by_node[node], 1) for node in family_by_node] + [
        (2, node, 0, 1) for node in range(300)
    ]
    members = create_literal_df(
        spark, rows, "group bigint, node bigint, family bigint, weight int"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members, 20).orderBy("node").collect():
        tiles[row.tile].append(row)
    pairs = [
        (a.node, b.node)
        for tile in tiles.values()
        for a, b in combinations(tile, 2)
        if a.side + b.side == 0 and a.family != b.family
    ]
    assert sorted(pairs) == [
        (a, b)
        for a, b in combinations(family_by_node, 2)
        if family_by_node[a] != family_by_node[b]
    ]
    assert max(map(len, tiles.values())) <= 60 and len(tiles) == 3 * 15 + 6


def test_groups_match_brute_force_for_edge_cases_chains_and_large_cluster(
    spark, spread_out
):
    at_threshold = [prose(1, 104), prose(1, 89), prose(2, 104), prose(2, 88)]
    chain = [
        " ".join(prose(3, 200).split()[start : start + 104])
        for start in range(0, 90, 7)
    ]
    case_variants = ["ONE two", "one\tTWO ", "one two three", "É b", "é b"]
    large_cluster = [
        apply_random_edits(prose(4, 120), seed, seed % 4) for seed in range(300)
    ]
    rows = [
        *enumerate(at_threshold + chain + case_variants + large_cluster),
        (None, prose(4, 120)),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows).withColumn("kept", lit("replaced"))
    result = group_near_duplicates(docs, similarity=0.85, block_nodes=32)
    assert Counter(check_passthrough_and_collect(result, *COLUMNS)) == Counter(
        brute_force_duplicate_groups(rows, 85)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = prose(1, 200)
    expected = [
        (3, text, "de"),
        (None, prose(2, 50), None),
        (7, "", None),
        (8, None, None),
        (9, prose(3, 50), None),
    ]
    duplicates = [
        (3, text, "en"),
        (3, text, "de"),
        (5, apply_random_edits(text, 0, 2), None),
        (None, text, None),
        expected[1],
    ]
    result = drop_near_duplicates(documents(spark, duplicates + expected))
    assert Counter(
        check_passthrough_and_collect(result, "doc_id", "text", "lang")
    ) == Counter(expected)


def test_query_matches_brute_force_on_sample_corpus(spark, sample_corpus):
    expected = sorted(brute_force_duplicate_groups(read_sample_rows(sample_corpus), 85))
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_corpus)) == expected


def test_empty_input_returns_no_groups(spark):
    assert (
        check_passthrough_and_collect(
            group_near_duplicates(documents(spark, [])), *COLUMNS
        )
        == []
    )
