"""BPE merging for a single word. The lowest-ranked pair is merged first, with ties broken left to right."""

import heapq
import sys
from collections.abc import Mapping
from itertools import repeat

SHORT_WORD_THRESHOLD = 128

_NO_MERGE = sys.maxsize

MergeRanks = Mapping[tuple[str, str], int]


def merge(word: str, ranks: MergeRanks) -> list[str]:
    """Apply BPE merges until no adjacent pair has a rank, and return the resulting tokens."""
    bounds = (
        _merge_by_scan(word, ranks)
        if len(word) <= SHORT_WORD_THRESHOLD
        else _merge_by_heap(word, ranks)
    )
    return [word[start:end] for start, end in zip(bounds, bounds[1:])]


def _merge_by_scan(word: str, ranks: MergeRanks) -> list[int]:
    """Compute token boundaries by linear scan. ``pair_ranks[i]`` is the merge rank of tokens ``i`` and ``i + 1``."""
    get_rank = ranks.get
    bounds = list(range(len(word) + 1))
    pair_ranks = list(map(get_rank, zip(word, word[1:]), repeat(_NO_MERGE)))
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
        index = pair_ranks.index(min_rank)
        del bounds[index + 1], pair_ranks[index]
        start, end = bounds[index], bounds[index + 1]
        if index > 0:
            pair_ranks[index - 1] = get_rank(
                (word[bounds[index - 1] : start], word[start:end]), _NO_MERGE
            )
        if index < len(pair_ranks):
            pair_ranks[index] = get_rank(
                (word[start:end], word[end : bounds[index + 2]]), _NO_MERGE
            )
    return bounds


def _merge_by_heap(word: str, ranks: MergeRanks) -> list[int]:
    """Compute the same token boundaries with a heap, avoiding the quadratic cost of scanning very long words."""
    next_bound = {start: start + 1 for start in range(len(word))}
    prev_bound = {end: start for start, end in next_bound.items()}
    heap = []

    def push_pair(middle: int) -> None:
        if 0 < middle < len(word):
            start = prev_bound[middle]
            end = next_bound[middle]
            if (rank := ranks.get((word[start:middle], word[middle:end]))) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

    for middle in next_bound:
        push_pair(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_bound.get(start) == middle and next_bound.get(middle) == end:
            del next_bound[middle]
            next_bound[start], prev_bound[end] = end, start
            push_pair(start)
            push_pair(end)
    return [*next_bound, len(word)]
