"""Fast, deterministic hashes for partitioning and sketching. No result depends on them being collision-free."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from chartloom.operators.frames import exprs

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_SPARK_SEED = 42
_MAX_FILTER_CELLS = 2**21


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Hash each word, matching the output of Spark's `xxhash64`."""
    return np.fromiter(
        map(xxh64_intdigest, words, repeat(_SPARK_SEED)), np.uint64, len(words)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


@dataclass(frozen=True)
class WordBloomFilter:
    """A single-hash Bloom filter of at most 16 MB. Its false positive rate grows with the number of words."""

    cells: np.ndarray

    @classmethod
    def of(cls, words_df: DataFrame) -> WordBloomFilter:
        cells = np.zeros(
            min(2 ** words_df.count().bit_length(), _MAX_FILTER_CELLS), np.int64
        )
        hashed_df = words_df.toDF("word").selectExpr("xxhash64(word) AS hash")
        by_cell = hashed_df.groupBy(
            *exprs(f"shiftright(hash, 6) & {len(cells) - 1} AS cell")
        )
        cell_bits = by_cell.agg(
            *exprs("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
        ).toArrow()
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self.cells[(hashes >> 6) % len(self.cells)] >> (hashes & 63) & 1 == 1
