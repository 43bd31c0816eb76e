"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and its 23
single-bit neighbours yields either one or six codewords. Two words within distance 2 share a neighbour, and
therefore share one of these codewords.

A fingerprint is split into three segments. For two fingerprints within `distance` bits, at most `distance // 3`
segments can differ in three or more bits. A key encodes one nearby codeword for each remaining segment, so such
fingerprints always share a key. At distance 4, only about 1 in 5,000 unrelated pairs does.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_NEARBY_CODEWORDS = 6
# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

MAX_DISTANCE = 3 * len(_SEGMENTS) - 1


def _syndrome(word: int) -> int:
    """Return the remainder of `word` modulo the generator polynomial, which is 0 exactly for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        if word >> (shift + _CHECK_BITS) & 1:
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables: check bits by index, and index XOR masks of nearby codewords by syndrome (-1 padded)."""
    bits = [1 << position for position in range(_WORD_BITS)]
    error_patterns = {
        _syndrome(sum(flips)): sum(flips)
        for n in range(4)
        for flips in combinations(bits, n)
    }
    bit_syndromes = [(bit, _syndrome(bit)) for bit in [0, *bits]]
    index_masks = np.full((len(error_patterns), _MAX_NEARBY_CODEWORDS), -1)
    for syndrome in error_patterns:
        masks = {
            (bit ^ error_patterns[syndrome ^ bit_syndrome]) >> _CHECK_BITS
            for bit, bit_syndrome in bit_syndromes
        }
        index_masks[syndrome, : len(masks)] = sorted(masks)
    return (
        np.array([_syndrome(index << _CHECK_BITS) for index in range(2**_INDEX_BITS)]),
        index_masks,
    )


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the nearby codewords for each 23-bit word, padded with negative values."""
    check_bits, index_masks = _tables()
    indices = words >> _CHECK_BITS
    syndromes = check_bits[indices] ^ (words & (2**_CHECK_BITS - 1))
    return indices[:, None] ^ index_masks[syndromes]


def compute_fuzzy_keys(
    fingerprints: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all fuzzy keys and the fingerprint that each key was derived from."""
    nearby = [
        find_nearby_codewords(fingerprints >> offset & (2**width - 1))
        for offset, width in _SEGMENTS
    ]
    all_keys, all_source_indices = [], []
    for combination_id, selected_segments in enumerate(
        combinations(nearby, len(_SEGMENTS) - distance // 3)
    ):
        keys = np.full(len(fingerprints), combination_id)
        source_indices = np.arange(len(fingerprints))
        for codewords in selected_segments:
            candidates = codewords[source_indices]
            rows, columns = np.nonzero(candidates >= 0)
            keys = keys[rows] << _INDEX_BITS | candidates[rows, columns]
            source_indices = source_indices[rows]
        all_keys.append(keys)
        all_source_indices.append(source_indices)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_source_indices)]
