"""Split large JSON arrays into smaller ones so that no task has to read a whole file.

Spark reads a JSON array in a single task, because a reader that starts mid-file cannot know
whether it is inside a string. Here the file is read as splittable text, in ranges that end before a closing
brace, and each range is scanned under both assumptions. A window over the per-range statistics then resolves
which one holds, and identifies the commas between top-level elements that can serve as split points. The file
is valid if and only if all of its parts are.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoevents.operators.chunks import pickle_by_value
from geoevents.operators.scratch import materialize
from geoevents.sources.json_files import WHOLE_FILE_OPTIONS, list_files

PART_BYTES = 4 * 2**20

_RANGE_KEY = ["path", "split", "range_no"]
_RANGE_SCHEMA = (
    "path string, split bigint, range_no bigint, file_size bigint, size bigint, text binary, quotes bigint, "
    "readings array<struct<depth_change: bigint, comma_depth: bigint, comma: bigint>>"
)


def read_parts(
    spark: SparkSession, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read files as ``path``, ``start`` and ``content`` rows, split into parts of about ``part_bytes``.

    Small or compressed files are read whole. All files go through Spark's text reader, and a record
    is never split, regardless of its length.
    """
    is_large = (col("_metadata.file_size") > part_bytes) & col(
        "_metadata.file_name"
    ).endswith(".json")
    files = spark.read.options(**WHOLE_FILE_OPTIONS).format("text").load(folder)
    whole_files = files.where(~is_large).selectExpr(
        "_metadata.file_path as path", "0L as start", "value as content"
    )
    if list_files(spark, folder).where(is_large).select("length").isEmpty():
        return whole_files
    segments = (
        spark.read.options(recursiveFileLookup="true", lineSep="}")
        .format("text")
        .load(folder)
        .where(is_large)
    )
    metadata_columns = (
        f"_metadata.file_{name}" for name in ("path", "block_start", "size")
    )
    with_metadata = segments.selectExpr(*metadata_columns, "binary(value)")
    schema = to_arrow_schema(StructType.fromDDL(_RANGE_SCHEMA))
    ranges = with_metadata.mapInArrow(
        partial(pickle_by_value(_build_ranges), part_bytes=part_bytes, schema=schema),
        _RANGE_SCHEMA,
    )
    return whole_files.union(_assemble_parts(materialize(ranges)))


def _assemble_parts(ranges: DataFrame) -> DataFrame:
    """Build a JSON array from each split point to the next, replacing the boundary commas with brackets.

    Only the tail of each part moves between ranges.
    """
    split_points = materialize(_find_split_points(ranges.drop("text")))
    with_split_points = ranges.select(*_RANGE_KEY, "text").join(
        split_points, _RANGE_KEY
    )
    head = expr(
        "struct(position, string(substring(text, 1, nvl(cut, length(text)))) as head)"
    )
    part_tails = with_split_points.groupBy("path", col("open_part").alias("start")).agg(
        concat_ws("", sort_array(collect_list(head))["head"]).alias("ending")
    )
    parts = with_split_points.where("cut is not null").join(
        part_tails, ["path", "start"], "left"
    )
    body = expr("string(substring(text, cut + if(start = 0, 1, 2))) || nvl(ending, '')")
    content = concat(expr("if(start = 0, '', '[')"), body, expr("if(is_last, '', ']')"))
    # A part with no object comes from an extra comma and must not be accepted as an empty array.
    may_be_valid = col("read_whole") & (
        body.contains("{") | expr("start = 0 and is_last")
    )
    return parts.select(
        "path", "start", when(may_be_valid, content).otherwise("").alias("content")
    )


def _find_split_points(ranges: DataFrame) -> DataFrame:
    """Find each range's split point, if it has one.

    ``cut`` is its offset in the range and ``start`` its offset in the file. ``open_part`` is the
    start offset of the part that continues from earlier ranges.
    """
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy(*_RANGE_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(column: str) -> Column:
        return coalesce(F.sum(column).over(preceding_window), lit(0))

    has_top_level_comma = expr("reading.comma >= 0 and depth + reading.comma_depth = 1")
    return (
        ranges.withColumn(
            "reading", get("readings", (sum_preceding("quotes") % 2).cast("int"))
        )
        .withColumns(
            {
                "depth": sum_preceding("reading.depth_change"),
                "position": sum_preceding("size"),
            }
        )
        .withColumn(
            "cut",
            when(col("position") == 0, 0)
            .when(has_top_level_comma, col("reading.comma"))
            .cast("int"),
        )
        .withColumn("start", col("position") + col("cut"))
        .select(
            *_RANGE_KEY,
            "position",
            "cut",
            "start",
            F.max("start").over(preceding_window).alias("open_part"),
            (col("start") == F.max("start").over(file_window)).alias("is_last"),
            # The reader drops a trailing brace and a byte order mark. A valid file has neither.
            (F.sum("size").over(file_window) == col("file_size")).alias("read_whole"),
        )
    )


def _build_ranges(
    batches: Iterator[pa.RecordBatch], part_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Concatenate the brace-delimited segments of each file split into ranges, and scan each range."""
    segments = (
        row
        for batch in batches
        for row in zip(*(column.to_pandas() for column in batch.columns))
    )
    for (path, split, file_size), rows in groupby(segments, key=lambda row: row[:3]):
        for range_no, text in enumerate(
            _concat_segments((row[3] for row in rows), part_bytes)
        ):
            text = text if split or range_no else text[1:]
            row = {
                "path": path,
                "split": split,
                "range_no": range_no,
                "file_size": file_size,
                **_scan_range(text),
            }
            yield pa.RecordBatch.from_pylist([row], schema)


def _concat_segments(segments: Iterator[bytes], part_bytes: int) -> Iterator[bytes]:
    buffer = bytearray()
    for segment in segments:
        buffer += b"}" + segment
        if len(buffer) >= part_bytes:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def _scan_range(text: bytes) -> dict:
    """Count a range's unescaped ``quotes`` and summarise its nesting.

    ``readings`` holds two summaries: the first assumes the range starts outside a string, the second inside one.
    """
    byte_values = np.frombuffer(
        text.replace(rb"\\", b"..").replace(rb"\"", b".."), np.uint8
    )
    offsets = np.flatnonzero(np.isin(byte_values, list(b'"{}[],')))
    tokens = byte_values[offsets]
    is_quote = tokens == ord('"')
    odd_quote_parity = np.cumsum(is_quote) % 2 == 1
    summaries = [
        _summarise_nesting(tokens[mask], offsets[mask])
        for mask in (~odd_quote_parity, odd_quote_parity)
    ]
    return {
        "size": len(text),
        "text": text,
        "quotes": is_quote.sum(),
        "readings": summaries,
    }


def _summarise_nesting(tokens: np.ndarray, offsets: np.ndarray) -> dict[str, int]:
    """Return the net change in nesting depth, and the shallowest comma's depth and offset (-1 if there is none)."""
    depth_deltas = np.isin(tokens, list(b"{[")).astype(int) - np.isin(
        tokens, list(b"}]")
    )
    depths = np.cumsum(depth_deltas)
    comma_indices = np.flatnonzero(tokens == ord(","))
    if not comma_indices.size:
        return {"depth_change": depth_deltas.sum(), "comma_depth": 0, "comma": -1}
    shallowest = comma_indices[depths[comma_indices].argmin()]
    return {
        "depth_change": depth_deltas.sum(),
        "comma_depth": depths[shallowest],
        "comma": offsets[shallowest],
    }
