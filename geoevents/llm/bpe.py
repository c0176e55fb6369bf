"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

The vocabulary is broadcast. Each task splits its texts at safe boundaries, applies merges once per distinct piece,
and assembles the token IDs with vectorised operations. No shuffle is required.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from geoevents.llm.batches import (
    buffers_to_binary_array,
    binary_array_to_buffers,
    lengths_to_offsets,
)
from geoevents.llm.byte_pairs import merge
from geoevents.llm.documents import with_struct_fields
from geoevents.llm.pieces import encode_by_piece
from geoevents.llm.text import encode_utf8
from geoevents.llm.tokenizer_files import has_plain_added_tokens, is_byte_level_split

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabularies represent each byte as its Latin-1 character. Space and non-printable bytes map to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_PLACEHOLDER = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHAR_TO_BYTE = {chr(_BYTE_TO_PLACEHOLDER.get(byte, byte)): byte for byte in range(256)}


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an ``ids`` column with the token IDs of each text.

    Special tokens in the text map to their own IDs, but none are inserted. Null or empty text produces no IDs.
    Each row is encoded independently.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        _read_vocabulary(tokenizer_file)
    )

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_by_piece(batches, _Codec(**broadcast_vocab.value).encode)

    return docs.withColumn("ids", encode_udf(encode_utf8("text")))


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        _read_vocabulary(tokenizer_file)
    )

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(**broadcast_vocab.value).decode, batches)

    return df.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run the equivalent of :func:`encode_texts` followed by :func:`decode_ids` in a single Python UDF."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        _read_vocabulary(tokenizer_file)
    )

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(**broadcast_vocab.value)
        for ids in encode_by_piece(batches, codec.encode):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

    return with_struct_fields(docs, round_trip_udf(encode_utf8("text")))


def _read_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        or config["normalizer"]
        or not is_byte_level_split(config["pre_tokenizer"])
        or not has_plain_added_tokens(config)
    ):
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    return {
        "tokens": model["vocab"],
        "merges": [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ],
        "specials": {token["content"]: token["id"] for token in config["added_tokens"]},
    }


class _Codec:
    """Per-task BPE encoder and decoder that holds the vocabulary lookup tables."""

    def __init__(
        self,
        tokens: dict[str, int],
        merges: list[tuple[str, str]],
        specials: dict[str, int],
    ):
        self._tokens, self._specials = tokens, specials
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._words = regex.compile(WORD_PATTERN).findall
        special_patterns = [
            *map(regex.escape, sorted(specials, key=len, reverse=True)),
            "(?!)",
        ]
        self._split_at_specials = regex.compile(f"({'|'.join(special_patterns)})").split
        id_to_bytes = {token_id: token.encode() for token, token_id in specials.items()}
        id_to_bytes |= {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in tokens.items()
            if token not in specials
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text as a list of token IDs."""
        return pa.array([self._ids(text) for text in texts], pa.list_(pa.int32()))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs into text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        data, offsets = binary_array_to_buffers(
            self._spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        texts = buffers_to_binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _ids(self, text: str) -> list[int]:
        ids = []
        for segment in self._split_at_specials(text):
            if segment in self._specials:
                ids.append(self._specials[segment])
                continue
            for word in self._words(segment):
                symbols = (
                    word.encode().decode("latin-1").translate(_BYTE_TO_PLACEHOLDER)
                )
                ids.extend(map(self._tokens.get, merge(symbols, self._ranks)))
        return ids
