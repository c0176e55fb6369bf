"""Static range asymmetric numeral system (rANS) coding of token ids, in frames of independent blocks.

All blocks of a frame share one frequency table. Within a block, ``LANES`` interleaved coders share one stream of
32-bit words. A block's checkpoint stores their final states, so each block can be decoded independently, and
coding is vectorized across all lanes and blocks. (Based on Duda, "Asymmetric numeral systems", 2013,
and Giesen, "Interleaved entropy coders", 2014.)

Frame layout (little-endian):

    header       "RANS", then as uint32: number of ids, ids per block, table size in bytes
    table        zlib-compressed uint32 frequencies indexed by id, summing to 2 ** 20
    checkpoints  per block: uint32 number of words, uint32 CRC-32 of its ids as uint32, a uint64 state per lane
    checksum     uint32 CRC-32 of all of the above
    words        uint32, concatenated in block order
"""

import struct
import zlib

import numpy as np

from geoevents.llm.batches import lengths_to_offsets

LANES = 32
BLOCK_IDS = 1 << 14
SCALE_BITS = 20

_MAGIC = b"RANS"
_HEADER = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_CHECKPOINT = np.dtype(
    [("words", "<u4"), ("checksum", "<u4"), ("states", "<u8", LANES)]
)
# States stay between this bound and 2 ** 63, so renormalization reads or writes at most one word.
_STATE_LOWER_BOUND = 1 << 31


class CorruptFrameError(ValueError):
    """Raised when a frame fails an integrity check."""


def encode_frame(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Encode one or more ids, each below 2 ** 20, as a frame. ``block_ids`` must be a multiple of ``LANES``."""
    if not len(ids) or ids.min() < 0 or ids.max() >> SCALE_BITS or block_ids % LANES:
        raise ValueError(
            f"expected ids from 0 to {(1 << SCALE_BITS) - 1}, in blocks of a multiple of {LANES}"
        )
    freqs = _normalize_frequencies(np.bincount(ids))
    cum_freqs = np.cumsum(freqs) - freqs
    block_ids = min(block_ids, len(ids) + -len(ids) % LANES)
    # Pad the last block with an extra symbol of probability 1, which leaves the coder state unchanged.
    padded_ids = np.pad(
        ids.astype("<u4"), (0, -len(ids) % block_ids), constant_values=len(freqs)
    )
    padded_freqs = np.append(freqs, np.uint64(1 << SCALE_BITS))
    cum_freqs = np.append(cum_freqs, np.uint64(0))
    symbols = padded_ids.reshape(-1, block_ids // LANES, LANES)

    states = np.full((len(symbols), LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols.shape, "<u4")
    emit_mask = np.empty(symbols.shape, bool)
    for step in reversed(range(symbols.shape[1])):
        symbol = symbols[:, step].astype(np.intp)
        freq = padded_freqs.take(symbol)
        words[:, step] = states
        emit_mask[:, step] = needs_renorm = states >= freq << (63 - SCALE_BITS)
        quotient, remainder = np.divmod(states >> (needs_renorm * np.uint64(32)), freq)
        states = (quotient << SCALE_BITS) + remainder + cum_freqs.take(symbol)

    checkpoints = np.empty(len(symbols), _CHECKPOINT)
    checkpoints["words"], checkpoints["states"] = (
        np.count_nonzero(emit_mask, axis=(1, 2)),
        states,
    )
    checkpoints["checksum"] = _block_checksums(padded_ids[: len(ids)], block_ids)
    table = zlib.compress(freqs.astype("<u4"), level=1)
    metadata = (
        struct.pack(_HEADER, _MAGIC, len(ids), block_ids, len(table))
        + table
        + checkpoints.tobytes()
    )
    return (
        metadata
        + zlib.crc32(metadata).to_bytes(4, "little")
        + words.compress(emit_mask.ravel()).tobytes()
    )


def decode_frame(frame: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in ``[start, stop)`` as uint32. Only the blocks covering that range are decoded and verified."""
    num_ids, block_ids, freqs, checkpoints, words = _parse_frame(frame)
    start, stop, _ = slice(start, stop).indices(num_ids)
    block_range = slice(start // block_ids, -(-stop // block_ids))
    alphabet = np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs)))
    slot_to_symbol = np.repeat(alphabet, freqs.astype(np.intp))
    cum_freqs = np.cumsum(freqs) - freqs
    read_offsets = lengths_to_offsets(checkpoints["words"])[:-1][block_range]
    states = checkpoints["states"][block_range].astype(np.uint64)

    symbols = np.empty((len(states), block_ids // LANES, LANES), "<u4")
    for step in range(symbols.shape[1]):
        slot = states & ((1 << SCALE_BITS) - 1)
        symbols[:, step] = symbol = slot_to_symbol.take(slot.view(np.intp)).astype(
            np.intp
        )
        states = (
            freqs.take(symbol) * (states >> SCALE_BITS) + slot - cum_freqs.take(symbol)
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        block_indices = renorm_lanes // LANES
        read_counts = np.bincount(block_indices, minlength=len(states))
        read_offsets += read_counts
        word_indices = (read_offsets - np.cumsum(read_counts)).take(
            block_indices
        ) + np.arange(len(renorm_lanes))
        states.put(
            renorm_lanes,
            states.take(renorm_lanes) << 32 | words.take(word_indices, mode="clip"),
        )

    base_offset = block_range.start * block_ids
    ids = symbols.reshape(-1)[: num_ids - base_offset]
    if (
        _block_checksums(ids, block_ids)
        != checkpoints["checksum"][block_range].tolist()
    ):
        raise CorruptFrameError("a block does not match its checksum")
    return ids[start - base_offset : stop - base_offset]


def _parse_frame(frame: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    magic, num_ids, block_ids, table_bytes = struct.unpack_from(
        _HEADER, frame.ljust(_HEADER_BYTES)
    )
    table_end = _HEADER_BYTES + table_bytes
    metadata_end = table_end + -(-num_ids // max(block_ids, 1)) * _CHECKPOINT.itemsize
    checksum = zlib.crc32(frame[:metadata_end]).to_bytes(4, "little")
    if (
        magic != _MAGIC
        or frame[metadata_end : metadata_end + 4] != checksum
        or (len(frame) - metadata_end) % 4
    ):
        raise CorruptFrameError("the header does not match its checksum")
    freqs = np.frombuffer(
        zlib.decompress(frame[_HEADER_BYTES:table_end]), "<u4"
    ).astype(np.uint64)
    words = np.frombuffer(frame[metadata_end + 4 :] or bytes(4), "<u4")
    return (
        num_ids,
        block_ids,
        freqs,
        np.frombuffer(frame[table_end:metadata_end], _CHECKPOINT),
        words,
    )


def _normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** SCALE_BITS``, with a minimum of 1 for each id that occurs."""
    is_present = counts > 0
    freqs = counts * ((1 << SCALE_BITS) - is_present.sum()) // counts.sum() + is_present
    freqs[counts.argmax()] += (1 << SCALE_BITS) - freqs.sum()
    return freqs.astype(np.uint64)


def _block_checksums(ids: np.ndarray, block_ids: int) -> list[int]:
    return [
        zlib.crc32(ids[start : start + block_ids])
        for start in range(0, len(ids), block_ids)
    ]
