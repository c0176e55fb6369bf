"""Read and write a corpus as a single stream of token ids in compressed binary frames.

The output directory holds two Parquet tables, so Spark's commit protocol handles failed and retried tasks and any
file system is supported:

- ``frames``: one row per :mod:`~geoevents.llm.rans` frame of whole documents, with its ``doc_ids``, ``lengths``,
  ``shard`` and token ``offset`` within that shard. A shard is a range of documents stored in one file.
- ``shards``: each shard's start offset in the stream. It is written last, so its presence marks a complete write.
"""

from collections import deque
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    xxhash64,
)

from geoevents.llm.batches import buffers_to_binary_array, lengths_to_offsets
from geoevents.llm.documents import frugally
from geoevents.llm.pieces import encode_by_piece
from geoevents.llm.rans import decode_frame, encode_frame
from geoevents.llm.text import encode_utf8
from geoevents.llm.tokenizer_files import TokenizerFile
from geoevents.operators.projection import create_literal_df
from geoevents.session import overriding

SHARD_BYTES = 64 << 20
FRAME_TEXT_BYTES = 5 << 20

_FRAME_SCHEMA = "shard int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, frame binary"
_SHARD_SCHEMA = "shard int, shard_start bigint"
# Frames are large and already compressed. Small row groups let many tasks read one file in parallel.
_FRAME_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.column.statistics.enabled#frame": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
    frame_text_bytes: int = FRAME_TEXT_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to a new directory in ascending ``doc_id`` order.

    Null or empty text produces only ``eos_id``. Null document ids sort last, ties are broken by a hash of the text,
    and duplicate rows are preserved. Adjacent shuffle partitions are coalesced into shards of up to
    ``shard_bytes``.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = TokenizerFile(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_frames(batches, broadcast_tokenizer, eos_id, frame_text_bytes)

    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    ordered = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    with frugally(spark), overriding(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shard_bytes)}
    ):
        ordered.mapInArrow(encode_partition, _FRAME_SCHEMA).write.options(
            **_FRAME_OPTIONS
        ).parquet(f"{path}/frames")
    sizes = dict(
        sorted(_read_frames(spark, path).groupBy("shard").sum("n_ids").collect())
    )
    shard_starts = create_literal_df(
        spark, zip(sizes, accumulate(sizes.values(), initial=0)), _SHARD_SCHEMA
    )
    shard_starts.coalesce(1).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and little-endian uint32 ``ids``.

    Frames are decoded in parallel. A corrupt frame fails the job.
    """
    frames = _read_frames_with_offsets(spark, path).select(
        "start", "doc_ids", "lengths", "frame"
    )
    return frames.mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as chunks of ``ids``, each with its own ``start`` offset.

    Only the blocks that overlap the range are decoded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            chunk_start = max(start, row["start"])
            ids = decode_frame(
                row["frame"], chunk_start - row["start"], stop - row["start"]
            )
            yield pa.record_batch({"start": [chunk_start], "ids": [ids.tobytes()]})

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_ids"), lit(stop)
    )
    frames = (
        _read_frames_with_offsets(spark, path).filter(overlaps).select("start", "frame")
    )
    return frames.mapInArrow(decode_range, "start bigint, ids binary")


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")


def _read_frames_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    # Small enough to broadcast: there is at most one shard per shuffle partition of the write job.
    shards = broadcast(spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"))
    return (
        _read_frames(spark, path)
        .join(shards, "shard")
        .withColumn("start", col("shard_start") + col("offset"))
    )


def _encode_frames(
    batches: Iterator[pa.RecordBatch],
    broadcast_tokenizer: TokenizerFile,
    eos_id: int,
    frame_text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer = broadcast_tokenizer.load()
    pending_doc_ids = deque()
    offset = 0

    def iter_texts() -> Iterator[pa.Array]:
        for batch in batches:
            pending_doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    def encode(chunks: list[str]) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    for token_lists in encode_by_piece(
        iter_texts(), encode, broadcast_tokenizer.cuttable, frame_text_bytes
    ):
        doc_offsets = token_lists.offsets.to_numpy().astype(np.int64)
        ids = np.insert(token_lists.values.to_numpy(), doc_offsets[1:], eos_id)
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": pa.array(
                    [[pending_doc_ids.popleft() for _ in range(len(token_lists))]],
                    pa.list_(pa.int64()),
                ),
                "lengths": [np.diff(doc_offsets) + 1],
                "frame": [encode_frame(ids)],
            }
        )
        offset += len(ids)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        ids = decode_frame(row["frame"])
        doc_offsets = lengths_to_offsets(row["lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": row["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": buffers_to_binary_array(
                    ids.view(np.uint8), doc_offsets * ids.itemsize
                ).cast(pa.binary()),
            }
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
