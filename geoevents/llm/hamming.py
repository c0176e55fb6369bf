"""Multi-index hashing for finding similar signatures of b-bit symbols.

The Hamming distance between two signatures is the number of symbols in which they differ. If it is below
``chunks * (errors + 1)``, then by the pigeonhole principle some chunk has at most ``errors`` mismatches. Each
signature is indexed by each chunk with every combination of ``errors`` symbols masked out, so all such pairs share
a bucket. (Based on Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012.)
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, posexplode

_MAX_SYMBOLS = 1000


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of a signature packed into ``chunks`` bigints, each holding ``symbols`` symbols of ``bits`` bits.

    The index tolerates up to ``errors`` mismatched symbols in a chunk.
    """

    chunks: int
    symbols: int = 6
    bits: int = 10
    errors: int = 1

    def __post_init__(self):
        if (
            min(self.chunks, self.bits) < 1
            or self.symbols * self.bits > 63
            or not 0 <= self.errors < self.symbols
        ):
            raise ValueError(
                "a chunk must fit 63 bits and have more symbols than errors"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 1e-5, **layout_kwargs: int
    ) -> "SignatureLayout":
        """Return the shortest layout whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
        layout = cls(1, **layout_kwargs)
        while layout.miss_chance(similarity) > max_miss_rate:
            layout = cls(layout.chunks + 1, **layout_kwargs)
            if layout.length > _MAX_SYMBOLS:
                raise ValueError(
                    f"a similarity of {similarity} needs a layout with shorter chunks or more errors"
                )
        return layout

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.symbols

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability of exceeding :attr:`max_distance` if symbols match with probability ``similarity``."""
        missed_distances = range(self.max_distance + 1, self.length + 1)
        return sum(
            math.comb(self.length, n)
            * (1 - similarity) ** n
            * similarity ** (self.length - n)
            for n in missed_distances
        )

    def pack(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the high bits of unsigned 64-bit hashes into signatures, one per row of :attr:`length` hashes."""
        symbols = (
            (hashes >> (64 - self.bits))
            .astype(np.int64)
            .reshape(-1, self.chunks, self.symbols)
        )
        return (symbols << self.bits * np.arange(self.symbols)).sum(axis=2)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the row-wise Hamming distance between ``left`` and ``right``, in symbols."""
        high_mask = sum(
            1 << (self.bits * (position + 1) - 1) for position in range(self.symbols)
        )
        low_mask = self._mask(()) ^ high_mask
        diff_bits = left ^ right
        # The addition carries into a symbol's high bit if any of its lower bits differ.
        return np.bitwise_count(
            (((diff_bits & low_mask) + low_mask) | diff_bits) & high_mask
        ).sum(axis=1)

    def buckets(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per index ``bucket``, dropping the ``signature`` column."""
        other_cols = [name for name in df.columns if name != "signature"]
        masks = [
            self._mask(excluded)
            for excluded in combinations(range(self.symbols), self.errors)
        ]
        chunks = df.select(
            *other_cols, posexplode("signature").alias("chunk_no", "chunk")
        )
        masked = chunks.withColumn("mask", explode(lit(masks)))
        return masked.select(
            *other_cols, expr("xxhash64(chunk_no, mask, chunk & mask)").alias("bucket")
        )

    def _mask(self, excluded: tuple[int, ...]) -> int:
        return sum(
            ((1 << self.bits) - 1) << self.bits * position
            for position in range(self.symbols)
            if position not in excluded
        )
