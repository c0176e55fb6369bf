"""Word shingle sets and their b-bit MinHash signatures.

Text is ASCII-lowercased and split into words on ASCII whitespace. Its shingle set contains a 64-bit hash of each
distinct n-gram of ``width`` words. Text with fewer words produces one shingle, and text with no words produces none.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from geoevents.llm.batches import lengths_to_offsets
from geoevents.llm.hamming import SignatureLayout
from geoevents.llm.text import encode_utf8

# Shingles are permuted in blocks that fit in the CPU cache.
_BLOCK_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: Column | str, width: int) -> Column:
    """Return the text's distinct shingle hashes as an array in ascending order."""

    @arrow_udf("array<bigint>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return _to_list_array([_shingle_set(text.as_py(), width) for text in texts])

    return shingles_udf(encode_utf8(text))


def minhash_sketch(text: Column | str, width: int, layout: SignatureLayout) -> Column:
    """Return a struct with the shingle set's size (``n_shingles``), content hash (``digest``) and ``signature``."""

    @arrow_udf("struct<n_shingles: bigint, digest: binary, signature: array<bigint>>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        multipliers = (
            _mix_hashes(
                np.arange(1, layout.length + 1, dtype=np.uint64) * _HASH_MULTIPLIER
            )
            | 1
        )
        min_hashes = np.full((len(texts), layout.length), np.iinfo(np.uint64).max)
        sizes, digests = [], []
        for text, row_mins in zip(texts, min_hashes):
            shingle_hashes = _shingle_set(text.as_py(), width).view(np.uint64)
            for start in range(0, len(shingle_hashes), _BLOCK_SIZE):
                np.minimum(
                    row_mins,
                    np.multiply.outer(
                        multipliers, shingle_hashes[start : start + _BLOCK_SIZE]
                    ).min(axis=1),
                    out=row_mins,
                )
            sizes.append(len(shingle_hashes))
            digests.append(xxhash.xxh3_128_digest(shingle_hashes))
        fields = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            _to_list_array(layout.pack(_mix_hashes(min_hashes))),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "signature"])

    return sketch_udf(encode_utf8(text))


def _shingle_set(text: bytes, width: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    shingle_count = max(len(word_hashes) - width + 1, min(len(word_hashes), 1))
    hashes = np.zeros(shingle_count, np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes = (
            hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + shingle_count]
        )
    sorted_hashes = np.sort(_mix_hashes(hashes).view(np.int64))
    return np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER


def _to_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), np.concatenate(rows)
    )
