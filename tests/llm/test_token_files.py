"""Lossless round-trip tests for rANS frames and token files."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from geoevents.llm.queries import WORD_TOKENIZER, token_file_index
from geoevents.llm.rans import LANES, CorruptFrameError, decode_frame, encode_frame
from geoevents.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from geoevents.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, prose, read_sample_rows
from tests.support import collect_sorted_rows


def serialize_token_ids(tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**20 - 1), min_size=1),
    st.integers(1, 40),
    st.data(),
)
def test_any_frame_range_decodes_losslessly(pattern, repeat_count, data):
    ids = pattern * repeat_count
    frame = encode_frame(np.array(ids), block_ids=2 * LANES)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids) + 5))
    assert decode_frame(frame).tolist() == ids
    assert decode_frame(frame, start, stop).tolist() == ids[start:stop]


def test_frame_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.2, 1_000_000) % 5000
    counts = np.unique(ids, return_counts=True)[1]
    frame = encode_frame(ids)
    assert len(frame) < 1.03 * -(counts * np.log2(counts / len(ids))).sum() / 8
    assert np.array_equal(decode_frame(frame), ids)


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.random.default_rng(0).integers(0, 999, 4096)
    frame = encode_frame(ids, block_ids=1024)

    # The frame is corrupted on purpose.
    def flip_bit(offset: int) -> bytes:
        return frame[:offset] + bytes([frame[offset] ^ 0x10]) + frame[offset + 1 :]

    for corrupt_frame in (
        b"",
        frame[:40],
        frame[:-400],
        frame[:-1],
        *map(flip_bit, (0, 5, 30, len(frame) - 600)),
    ):
        with pytest.raises(CorruptFrameError):
            decode_frame(corrupt_frame)
    assert np.array_equal(decode_frame(flip_bit(len(frame) - 600), 0, 3072), ids[:3072])


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, spread_out, tmp_path, word_tokenizer
):
    rows = [
        *edge_case_rows(),
        *((doc_id * 7 % 100, prose(doc_id, 80)) for doc_id in range(100)),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows),
        path,
        tokenizer_path(WORD_TOKENIZER),
        1,
        frame_text_bytes=4000,
    )
    actual = read_token_files(spark, path).orderBy("start").collect()
    assert spark.read.parquet(f"{path}/shards").count() > 1
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = Counter(
        (doc_id, serialize_token_ids(word_tokenizer, text)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == expected

    chunks = collect_sorted_rows(read_token_range(spark, path, 5000, 60_000))
    assert chunks[0][0] == 5000
    assert (
        b"".join(ids for _, ids in chunks)
        == b"".join(row.ids for row in actual)[4 * 5000 : 4 * 60_000]
    )


def test_token_file_index_covers_all_sample_documents(
    spark, sample_corpus, word_tokenizer
):
    expected, start = [], 0
    for doc_id, text in read_sample_rows(sample_corpus):
        token_bytes = serialize_token_ids(word_tokenizer, text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert collect_sorted_rows(token_file_index(spark, sample_corpus)) == expected


def test_empty_dataset_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_path(WORD_TOKENIZER),
        1,
    )
    write_token_files(*args)
    assert read_token_files(spark, args[1]).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)
