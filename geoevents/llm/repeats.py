"""Exact substring deduplication: remove every long repeated byte string in the corpus using sharded suffix arrays.

A *window* is ``min_length`` consecutive bytes, and its *anchor* is its minimizer: the minimum hash of its k-grams.
Identical windows have the same anchor, so sharding by anchor never misses a match:

1. Texts are split into overlapping *segments*: runs of windows with the same anchor. Only the anchors are
   shuffled at first, and segments whose anchor occurs only once are pruned.
2. Identical segments are deduplicated and counted. Each shard's suffix array and longest common prefix (LCP)
   array identify the windows that occur more than once.
3. Skewed anchors, shared by too many distinct segments, are deferred. Their segments are split again using longer
   k-grams, up to the whole window, so shards stay small however common a passage is.
"""

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from geoevents.llm.batches import (
    binary_array_to_buffers,
    map_whole_groups,
    lengths_to_offsets,
)
from geoevents.llm.documents import (
    join_doc_attributes,
    doc_key,
    unique_column_name,
    stored,
)
from geoevents.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from geoevents.llm.text import let, encode_utf8
from geoevents.operators.joins import join_lookup
from geoevents.operators.projection import union_all
from geoevents.operators.scratch import materialize, materialize_with_metrics

MIN_LENGTH = 200
SHARD_BYTES = 1 << 20

_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = (1 << 32) - 1
_SEPARATOR, _FIRST_BYTE = 1, 2


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges covered by ``min_length``-byte substrings that occur more than once.

    A span has a zero-based ``start`` and an exclusive ``end``, as UTF-8 byte offsets. The other occurrence may be in
    the same document and may overlap; a match never crosses document boundaries. All occurrences are marked, so
    duplicate rows are covered in full. Null and short texts have no spans. ``shard_bytes`` does not affect the result.
    """
    docs_with_spans = join_doc_attributes(
        docs, _find_repeated_spans(docs, min_length, shard_bytes)
    )
    return docs_with_spans.withColumn("spans", coalesce("spans", array()))


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, preserving all rows and columns.

    Partially covered characters are removed entirely, so the text stays valid UTF-8. A null text stays null.
    """
    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = join_doc_attributes(
        docs,
        _find_repeated_spans(docs, min_length, shard_bytes).withColumnRenamed(
            "spans", spans_col
        ),
    )
    remaining_bytes = let(
        encode_utf8("text"),
        lambda content: remove_byte_spans(
            content, _align_to_char_boundaries(content, col(spans_col))
        ),
    )
    return docs_with_spans.withColumn(
        "text",
        when(isnull(spans_col), col("text")).otherwise(remaining_bytes.cast("string")),
    ).drop(spans_col)


def remove_byte_spans(content: Column, spans: Column) -> Column:
    """Return ``content`` with the given byte spans removed. Spans must be in ascending order."""

    def concat_gaps(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return concat_ws("", gaps).cast("binary")

    return let(content, concat_gaps)


@stored
def _find_repeated_spans(
    docs: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    pieces = docs.select(
        doc_key().alias("doc_key"),
        lit(0).alias("offset"),
        encode_utf8("text").alias("content"),
    )
    choices = max(1, 3 * min_length // 4)
    span_dfs = []
    while True:
        segments = _find_candidate_segments(pieces, min_length, choices)
        distinct_segments = materialize(
            segments.groupBy("anchor", "content").agg(count("*").alias("copies"))
        )
        bytes_per_anchor = distinct_segments.groupBy("anchor").agg(
            F.sum(length("content")).alias("load")
        )
        is_skewed = (col("load") > shard_bytes) & lit(choices > 1)
        skewed_anchors, num_skewed = materialize_with_metrics(
            bytes_per_anchor.filter(is_skewed).select("anchor"), count("*")
        )
        repeats = map_whole_groups(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti"),
            "anchor",
            partial(_find_repeats_in_shard, min_length=min_length),
            "digest binary, start int, end int",
            shard_bytes,
        )
        segment_locations = segments.select(
            "doc_key", "offset", unhex(sha2("content", 256)).alias("digest")
        )
        span_dfs.append(segment_locations.join(materialize(repeats), "digest"))
        if not num_skewed:
            break
        pieces = segments.join(skewed_anchors, "anchor", "left_semi").drop("anchor")
        choices = max(1, choices // 6)
    ranges = collect_set(expr("struct(offset + start as start, offset + end as end)"))
    return (
        union_all(span_dfs)
        .groupBy("doc_key")
        .agg(let(sort_array(ranges), _merge_ranges).alias("spans"))
    )


@stored
def _find_candidate_segments(
    pieces: DataFrame, min_length: int, choices: int
) -> DataFrame:
    """Return the segments that may contain a repeated window, as ``doc_key``, ``anchor``, ``offset``, ``content``."""

    @arrow_udf("array<struct<anchor: bigint, start: int, length: int, sightings: int>>")
    def compute_segment_bounds(contents: pa.Array) -> pa.Array:
        tables = [
            _segment_by_anchor(
                np.frombuffer(content.as_py(), np.uint8), min_length, choices
            )
            for content in contents
        ]
        anchors, *int_columns = np.concatenate(tables, axis=1)
        fields = [anchors, *(column.astype(np.int32) for column in int_columns)]
        rows = pa.StructArray.from_arrays(
            fields, ["anchor", "start", "length", "sightings"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets([table.shape[1] for table in tables]), rows
        )

    def extract_segment(content: Column, bounds: Column) -> Column:
        return struct(
            bounds["anchor"].alias("anchor"),
            (col("offset") + bounds["start"]).alias("offset"),
            content.substr(bounds["start"] + 1, bounds["length"]).alias("content"),
        )

    bounds_by_piece = materialize(
        pieces.select(
            "doc_key", "offset", compute_segment_bounds("content").alias("cuts")
        )
    )
    segment_bounds = bounds_by_piece.select("doc_key", "offset", inline("cuts"))
    repeated_anchors = (
        segment_bounds.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"))
        .filter("sightings > 1")
    )
    candidate_bounds = (
        join_lookup(
            segment_bounds, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
        )
        .groupBy("doc_key", "offset")
        .agg(sort_array(collect_set(struct("start", "length", "anchor"))).alias("cuts"))
    )
    segments = let(
        col("content"),
        lambda content: transform(
            "cuts", lambda bounds: extract_segment(content, bounds)
        ),
    )
    return pieces.join(materialize(candidate_bounds), ["doc_key", "offset"]).select(
        "doc_key", inline(segments)
    )


def _segment_by_anchor(
    content: np.ndarray, min_length: int, choices: int
) -> np.ndarray:
    """Segment a text, returning four rows: each segment's anchor, start, length and anchor occurrence count.

    A window's anchor is the minimum of ``choices`` hashes. In periodic text the same anchor recurs at successive
    positions; these occurrences share a segment, up to a bounded length.
    """
    tables = [np.empty((4, 0), np.int64)]
    for batch_start in range(0, len(content) - min_length + 1, _WINDOW_BATCH_SIZE):
        batch = content[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + min_length - 1
        ].astype(np.uint64)
        hashes = _rolling_reduce(batch, min_length - choices + 1, _combine_hashes).view(
            np.int64
        )
        minimizers = _rolling_reduce(
            hashes & ~_POSITION_MASK | np.arange(len(hashes)), choices, np.minimum
        )
        run_starts = np.flatnonzero(_is_run_start(minimizers))
        anchors = hashes[minimizers[run_starts] & _POSITION_MASK]
        bounds = np.append(
            np.flatnonzero(
                _is_run_start(anchors) | _is_run_start(run_starts // choices)
            ),
            len(run_starts),
        )
        starts = np.append(run_starts, len(minimizers))[bounds]
        tables.append(
            [
                anchors[bounds[:-1]],
                batch_start + starts[:-1],
                np.diff(starts) + min_length - 1,
                np.diff(bounds),
            ]
        )
    return np.concatenate(tables, axis=1)


def _find_repeats_in_shard(segments: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return the byte ranges of each segment that are covered by repeated windows."""
    content, offsets = binary_array_to_buffers(segments["content"])
    text = np.append(
        np.insert(content.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR),
        np.int16(0),
    )
    offsets = offsets + np.arange(len(offsets))
    segment_ids = np.repeat(np.arange(len(segments)), np.diff(offsets))
    is_window_start = np.append(
        np.arange(len(segment_ids)) + min_length < offsets[segment_ids + 1], False
    )

    suffix_array = build_suffix_array(text)
    window_starts = suffix_array[is_window_start[suffix_array]]
    group_ids = np.cumsum(
        compute_permuted_lcp(text, suffix_array)[window_starts] < min_length
    )
    occurrences = np.bincount(
        group_ids, weights=segments["copies"].to_numpy()[segment_ids[window_starts]]
    )
    is_repeated = np.zeros(len(text), bool)
    is_repeated[window_starts] = occurrences[group_ids] > 1

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    digests = [
        hashlib.sha256(segment).digest()
        for segment in segments["content"].take(segment_ids[run_starts]).to_pylist()
    ]
    start, end = (
        np.stack([run_starts, run_ends + min_length - 1])
        - offsets[segment_ids[run_starts]]
    ).astype(np.int32)
    return pa.record_batch(
        {"digest": pa.array(digests, pa.binary()), "start": start, "end": end}
    )


def _rolling_reduce(values: np.ndarray, width: int, combine_fn: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values to one value, by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine_fn(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ (left >> 29)) * _HASH_MULTIPLIER + right) * _HASH_MULTIPLIER


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _merge_ranges(ranges: Column) -> Column:
    """Merge sorted ranges that overlap or are adjacent.

    Each range comes from a separate run of windows, so sorting by start also sorts by end.
    """
    first_spans = F.filter(
        ranges, lambda span, i: (i == 0) | (span["start"] > get(ranges, i - 1)["end"])
    )
    last_spans = F.filter(
        ranges,
        lambda span, i: coalesce(get(ranges, i + 1)["start"] > span["end"], lit(True)),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: _span(first["start"], last["end"])
    )


def _align_to_char_boundaries(content: Column, spans: Column) -> Column:
    """Expand the spans to UTF-8 character boundaries."""

    def is_continuation_byte(position: Column) -> Column:
        return content.substr(position + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = (position + direction * step for step in range(4))
        return coalesce(
            *(
                when(~is_continuation_byte(candidate), candidate)
                for candidate in candidates
            ),
            position
        )

    return transform(
        spans,
        lambda span: _span(
            find_boundary(span["start"], -1), find_boundary(span["end"], 1)
        ),
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
