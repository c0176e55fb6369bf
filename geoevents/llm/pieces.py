"""Split texts at token-safe boundaries, so that the tokenizer gets small pieces and encodes each distinct one once.

A split point lies before a run of whitespace, or between an ASCII letter or digit and a following ``.,;:!?``. A
tokenizer that pre-tokenizes on words and punctuation produces the same tokens for the pieces as for the whole text.
"""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoevents.llm.batches import buffers_to_binary_array, binary_array_to_buffers

BATCH_BYTES = 4 << 20

_MEMO_BYTES = 48 << 20
_ENCODE_CHUNK_BYTES = 16 << 10


def _byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SPACE = _byte_class(string.whitespace)
_IS_ALPHANUMERIC = _byte_class(string.ascii_letters + string.digits)
_MAY_FOLLOW_SPLIT = _byte_class(string.whitespace + ".,;:!?")
# Whether a non-ASCII character may be whitespace, indexed by the last two bytes of its UTF-8 encoding.
_MAY_BE_WIDE_SPACE = np.isin(
    np.arange(1 << 16),
    [
        int.from_bytes(chr(code).encode()[-2:])
        for code in range(0x80, 0x3001)
        if chr(code).isspace()
    ],
)

EncodeFn = Callable[[list[str]], pa.Array]


def find_safe_split_points(content: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the byte positions in ``[start, stop)`` at which UTF-8 text can be split safely."""
    start = max(start, 2)
    candidates = np.flatnonzero(_MAY_FOLLOW_SPLIT[content[start:stop]]) + start
    prev_bytes = content[candidates - 1]
    after_space = (
        _IS_SPACE[prev_bytes]
        | _MAY_BE_WIDE_SPACE[
            content[candidates - 2].astype(np.uint16) << 8 | prev_bytes
        ]
    )
    return candidates[
        np.where(
            _IS_SPACE[content[candidates]], ~after_space, _IS_ALPHANUMERIC[prev_bytes]
        )
    ]


def is_split_safe(token: str) -> bool:
    """Return whether a special token always stays within a single piece."""
    content = np.frombuffer(f"  {token}".encode(), np.uint8)
    return (
        not _IS_SPACE[content[2:]].any()
        and not find_safe_split_points(content, 3, len(content)).size
    )


def count_by_piece(
    batches: Iterable[pa.Array],
    count_fn: EncodeFn,
    splittable: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.Array]:
    """Sum the results of ``count_fn`` over the pieces of each binary text, preserving input order."""
    partial_count = 0
    for counts, text_ends in _iter_encoded_batches(
        batches, count_fn, splittable, batch_bytes
    ):
        running_totals = np.cumsum(np.concatenate([[partial_count], counts.to_numpy()]))
        *text_counts, partial_count = np.diff(
            running_totals[np.append(text_ends, len(counts))], prepend=0
        )
        if text_counts:
            yield pa.array(text_counts, pa.int64())


def encode_by_piece(
    batches: Iterable[pa.Array],
    encode_fn: EncodeFn,
    splittable: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.ListArray]:
    """Concatenate the lists that ``encode_fn`` returns for the pieces of each binary text, preserving input order."""
    pending_ids = []
    for piece_ids, text_ends in _iter_encoded_batches(
        batches, encode_fn, splittable, batch_bytes
    ):
        offsets = np.concatenate(
            [[0], piece_ids.offsets.to_numpy()[text_ends] + sum(map(len, pending_ids))]
        )
        pending_ids.append(piece_ids.values)
        if len(text_ends):
            ids = pa.concat_arrays(pending_ids)
            yield pa.ListArray.from_arrays(offsets, ids[: offsets[-1]])
            pending_ids = [ids[offsets[-1] :]]


def _iter_encoded_batches(
    batches: Iterable[pa.Array], encode_fn: EncodeFn, splittable: bool, batch_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the per-piece results and each text's exclusive end index in them, in batches of equal byte size.

    A long text spans several batches, so memory use does not grow with text length.
    """
    cache = _PieceCache(encode_fn)
    for texts in batches:
        content, offsets = binary_array_to_buffers(texts)
        batch_bounds = np.linspace(
            0, len(content), len(content) // batch_bytes + 2
        ).astype(np.int64)
        ends_by_batch = np.split(
            offsets[1:], np.searchsorted(offsets[1:], batch_bounds[1:-1], side="right")
        )
        split_points = offsets[:1]
        for start, stop, text_ends in zip(
            batch_bounds, batch_bounds[1:], ends_by_batch
        ):
            inner_splits = find_safe_split_points(
                content, start, stop if splittable else start
            )
            split_points = np.sort(
                np.concatenate([split_points[-1:], inner_splits, text_ends]),
                kind="stable",
            )
            split_points = split_points[np.diff(split_points, prepend=-1) > 0]
            yield cache.results_for(
                buffers_to_binary_array(content, split_points)
            ), np.searchsorted(split_points, text_ends)


class _PieceCache:
    """Per-task cache of encoded pieces, cleared when it exceeds its size limit."""

    def __init__(self, encode_fn: EncodeFn):
        self._encode = encode_fn
        self._forget()

    def results_for(self, pieces: pa.Array) -> pa.Array:
        """Return the result for each piece, encoding only cache misses."""
        if self._pieces.nbytes + self._results.nbytes > _MEMO_BYTES:
            self._forget()
        dict_array = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(dict_array.dictionary.take(misses))
        return self._results.take(cache_indices[dict_array.indices.to_numpy()])

    def _learn(self, pieces: pa.Array) -> None:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        _, offsets = binary_array_to_buffers(pieces)
        chunk_bounds = [
            *np.searchsorted(offsets, np.arange(0, offsets[-1], _ENCODE_CHUNK_BYTES)),
            len(texts),
        ]
        encoded = (
            self._encode(texts[start:stop])
            for start, stop in zip(chunk_bounds, chunk_bounds[1:])
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._results = pa.concat_arrays([self._results, *encoded])

    def _forget(self) -> None:
        self._pieces, self._results = pa.array([], pa.large_binary()), self._encode([])
