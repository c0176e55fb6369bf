"""Tests for token counts and BPE against the ``tokenizers`` library run on unsplit texts."""

import hashlib
import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geoevents.llm.bpe import decode_ids, encode_and_decode, encode_texts
from geoevents.llm.pieces import encode_by_piece
from geoevents.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_digests,
    token_lengths,
)
from geoevents.llm.token_counts import count_tokens
from geoevents.llm.tokenizer_files import TokenizerFile, tokenizer_path
from geoevents.operators.projection import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    check_passthrough_and_collect,
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    parts = [
        *sorted(set("".join(EDGE_CASE_TEXTS[1:]))),
        *" " * 20,
        *"\n.,'" * 4,
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)
    ]
    long_words = [
        "a" * 50_001,
        "".join(prose(1, 5000).split()),
        " " * 999 + "x",
        "12" * 300,
        "-" * 129,
    ]
    return [*enumerate(random_texts + long_words), *edge_case_rows()]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_counts_match_for_split_and_unsplit_texts(spark, rows, name):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    counts_df = count_tokens(
        documents(spark, rows).withColumn("n_tokens", lit("replaced")),
        path,
        batch_bytes=3000,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode_token_ids(tokenizer, text)))
        for doc_id, text in rows
    ]
    assert TokenizerFile(spark, path).cuttable and "Exchange" not in get_physical_plan(
        counts_df
    )
    assert Counter(
        check_passthrough_and_collect(counts_df, "doc_id", "n_bytes", "n_tokens")
    ) == Counter(expected)


def test_sentencepiece_token_counts_match_library(spark, rows):
    path = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    counts_df = count_tokens(documents(spark, rows), path, batch_bytes=3000)
    expected = [(doc_id, len(model.encode(text or ""))) for doc_id, text in rows]
    assert Counter(
        check_passthrough_and_collect(counts_df, "doc_id", "n_tokens")
    ) == Counter(expected)


def test_tokenizer_without_safe_split_points_encodes_full_text_untruncated(
    spark, tmp_path, byte_tokenizer
):
    config = json.loads(byte_tokenizer.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "One, two.\nThree\n"
    expected = len(encode_token_ids(tokenizer, text))
    tokenizer.enable_truncation(2)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert check_passthrough_and_collect(
        count_tokens(documents(spark, [(1, text)]), path), "n_tokens"
    ) == [(expected,)]


def test_long_text_is_tokenized_in_small_batches(monkeypatch):
    monkeypatch.setattr("geoevents.llm.pieces._MEMO_BYTES", 5000)
    batch_sizes = []

    def encode_as_bytes(pieces: list[str]) -> pa.Array:
        batch_sizes.append(len("".join(pieces).encode()))
        return pa.array(
            [list(piece.encode()) for piece in pieces], pa.list_(pa.int32())
        )

    texts = [b"", prose(1, 3000).encode(), b"", b"end", b""]
    batches = encode_by_piece(
        [pa.array([b"skipped", *texts])[1:]], encode_as_bytes, batch_bytes=500
    )
    assert [bytes(ids) for batch in batches for ids in batch.to_pylist()] == texts
    assert max(batch_sizes) < 520


def test_bpe_ids_match_library_and_round_trip(spark, rows, byte_tokenizer):
    docs_df = documents(spark, rows).withColumn("ids", lit("replaced"))
    actual = check_passthrough_and_collect(
        encode_and_decode(docs_df, tokenizer_path(BYTE_TOKENIZER)),
        "text",
        "ids",
        "decoded",
    )
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == encode_token_ids(byte_tokenizer, text) and decoded == (text or "")


def test_encode_texts_returns_token_ids(spark):
    encoded_df = encode_texts(
        documents(spark, [(1, "Hello world<|endoftext|>")]),
        tokenizer_path(BYTE_TOKENIZER),
    )
    assert check_passthrough_and_collect(encoded_df, "ids") == [([15496, 995, 50256],)]


def test_decoding_arbitrary_ids_matches_library(spark, byte_tokenizer):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(256), 50256, 60_000, 995], k=rng.randrange(9))
        for _ in range(2000)
    ]
    ids_df = create_literal_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -5, 64]]], "ids array<int>"
    )
    for ids, decoded in decode_ids(ids_df, tokenizer_path(BYTE_TOKENIZER)).collect():
        valid_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert decoded == byte_tokenizer.decode(valid_ids, skip_special_tokens=False)


def test_bpe_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), tokenizer_path(WORD_TOKENIZER))


def test_queries_match_library_on_sample_corpus(
    spark, sample_corpus, word_tokenizer, byte_tokenizer
):
    expected_lengths, expected_digests = [], []
    for doc_id, text in read_sample_rows(sample_corpus):
        token_count, ids = len(
            encode_token_ids(word_tokenizer, text)
        ), encode_token_ids(byte_tokenizer, text)
        expected_lengths.append(
            (doc_id, len(text.encode()), token_count, token_count > 2048)
        )
        hashes = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected_digests.append((doc_id, len(ids), *hashes))
    assert collect_sorted_rows(token_lengths(spark, sample_corpus)) == expected_lengths
    assert collect_sorted_rows(bpe_digests(spark, sample_corpus)) == expected_digests


def test_empty_input_returns_no_tokens(spark):
    assert (
        check_passthrough_and_collect(
            count_tokens(documents(spark, []), tokenizer_path(WORD_TOKENIZER)),
            "n_tokens",
        )
        == []
    )
    assert (
        check_passthrough_and_collect(
            encode_and_decode(documents(spark, []), tokenizer_path(BYTE_TOKENIZER)),
            "ids",
        )
        == []
    )
