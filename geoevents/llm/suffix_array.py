"""Suffix arrays by induced sorting (SA-IS) and permuted LCP arrays, computed for one shard within a task.

(Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", 2009, and
Karkkainen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009.)

A text is an array of positive integers terminated by a single sentinel, 0.
"""

import numpy as np

# Marks a slot that the current scan has yet to fill. Unused slots hold 0, as suffix 0 has no predecessor to induce.
_PENDING = -1
_STRETCH_BITS = 15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        sa = np.empty(len(text), np.int64)
        sa[np.cumsum(bucket_sizes)[text] - 1] = np.arange(len(text))
        return sa
    is_s_type = _is_smaller_than_next(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_starts = np.flatnonzero(is_lms)
    # Inducing from the leftmost S-type (LMS) positions in any order sorts the LMS substrings. Their ranks form a
    # reduced text, whose suffix array gives the order of the LMS suffixes.
    approx_sa = _induced_sort(text, is_s_type, bucket_sizes, lms_starts)
    ranks = _rank_lms_substrings(
        text,
        lms_starts,
        np.cumsum(is_lms).take(approx_sa.compress(is_lms[approx_sa])) - 1,
    )
    return _induced_sort(
        text, is_s_type, bucket_sizes, lms_starts[_build_reduced_suffix_array(ranks)]
    )


def compute_permuted_lcp(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix length with its suffix array predecessor."""
    predecessors = np.empty_like(sa)
    predecessors[sa] = np.roll(sa, 1)
    positions = np.arange(len(text))
    # If both suffixes are preceded by the same symbol, the LCP is reducible: the previous position's value minus one.
    irreducible = np.flatnonzero(np.roll(text, 1)[:-1] != text[predecessors[:-1] - 1])
    match_ends = positions.copy()
    match_ends[irreducible] += _match_lengths(
        text, irreducible, predecessors[irreducible], limit=None
    )
    return np.maximum.accumulate(match_ends) - positions


def _build_reduced_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array of the reduced text.

    Comparisons never continue past a unique rank, so the recursion only needs the first of each run of unique
    ranks. The rest are placed by rank alone.
    """
    counts = np.bincount(ranks)
    is_unique = counts.take(ranks) == 1
    needed = np.flatnonzero(np.append(~(is_unique & np.roll(is_unique, 1))[:-1], True))
    is_needed_rank = np.bincount(ranks[needed], minlength=len(counts)) > 0
    sa = np.empty(len(ranks), np.int64)
    sa[np.cumsum(counts).take(ranks) - 1] = np.arange(len(ranks))
    sa[np.repeat(is_needed_rank, counts)] = needed[
        build_suffix_array(np.cumsum(is_needed_rank)[ranks[needed]] - 1)
    ]
    return sa


def _is_smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The symbol after a run of equal symbols determines the whole run's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    lms_starts: np.ndarray,
) -> np.ndarray:
    """Bucket the LMS suffixes, then induce L-type suffixes left to right and S-type suffixes right to left."""
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_starts = bucket_ends - bucket_sizes
    l_type_sizes = np.bincount(text.compress(~is_s_type), minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [l_type_sizes, bucket_sizes - l_type_sizes]
    ).ravel()
    is_l_type_slot = np.repeat(
        np.tile([True, False], len(bucket_sizes)), sub_bucket_sizes
    )
    follows_s_type = np.concatenate([[False], is_s_type[:-1]])
    follows_l_type = np.concatenate([[False], ~is_s_type[:-1]])

    sa = np.where(is_l_type_slot, _PENDING, 0)
    free_slots = bucket_starts + l_type_sizes
    for start in range(0, len(lms_starts), 1 << _STRETCH_BITS):
        _append_to_buckets(
            lms_starts[start : start + (1 << _STRETCH_BITS)], text, sa, free_slots
        )
    _scan(sa, follows_l_type, text, bucket_starts)

    # The second pass runs the same scan in reverse. It never induces the sentinel, which is the smallest suffix.
    reversed_sa = np.where(is_l_type_slot, sa, _PENDING)[::-1].copy()
    reversed_sa[-1] = len(text) - 1
    _scan(
        reversed_sa,
        follows_s_type,
        len(bucket_sizes) - 1 - text,
        len(text) - bucket_ends[::-1],
    )
    return reversed_sa[::-1]


def _scan(
    sa: np.ndarray,
    should_induce: np.ndarray,
    buckets: np.ndarray,
    free_slots: np.ndarray,
) -> None:
    """Scan ``sa`` once, appending the predecessor of each suffix flagged in ``should_induce`` to its bucket.

    All slots before the first pending one are final, so they are processed as one batch.
    """
    start, batch_size = 0, 1
    while start < len(sa):
        batch = sa[start : start + batch_size]
        if batch[min_index := batch.argmin()] == _PENDING:
            batch = batch[:min_index]
        _append_to_buckets(
            batch.compress(should_induce.take(batch)) - 1, buckets, sa, free_slots
        )
        start += len(batch)
        batch_size = min(2 * len(batch) + 1024, 1 << _STRETCH_BITS)


def _append_to_buckets(
    suffixes: np.ndarray, buckets: np.ndarray, sa: np.ndarray, free_slots: np.ndarray
) -> None:
    """Append a bounded batch of suffixes to their buckets, preserving their order within each bucket."""
    input_order = np.arange(len(suffixes))
    sort_keys = buckets.take(suffixes).astype(np.int64) << _STRETCH_BITS | input_order
    sort_keys.sort()
    bucket_ids = sort_keys >> _STRETCH_BITS
    slots = (
        np.maximum.accumulate(free_slots.take(bucket_ids) - input_order) + input_order
    )
    sa[slots] = suffixes.take(sort_keys & ((1 << _STRETCH_BITS) - 1))
    free_slots[bucket_ids] = slots + 1


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, sort_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sort order. Equal substrings share a rank."""
    starts = lms_starts[sort_order]
    lengths = (np.diff(lms_starts, append=lms_starts[-1]) + 1)[sort_order]
    same_length = np.flatnonzero(lengths[:-1] == lengths[1:])
    is_new_rank = np.ones(len(lms_starts), bool)
    is_new_rank[same_length + 1] = (
        _match_lengths(
            text, starts[same_length], starts[same_length + 1], lengths[same_length]
        )
        < lengths[same_length]
    )
    ranks = np.empty(len(lms_starts), np.int32)
    ranks[sort_order] = np.cumsum(is_new_rank) - 1
    return ranks


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None
) -> np.ndarray:
    """Return the common prefix length for each pair of distinct positions, optionally capped at ``limit``."""
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.arange(len(left)), 0
    while active.size:
        shifted = text[offset:]
        active = active.compress(
            shifted.take(left.take(active)) == shifted.take(right.take(active))
        )
        offset += 1
        lengths[active] = offset
        if limit is not None:
            active = active.compress(limit.take(active) > offset)
    return lengths
