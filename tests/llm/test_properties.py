"""Property-based tests for the task-level logic of substring deduplication, phrase mining and whitening."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm import phrase_shards
from chartloom.llm.collocations import MiningConfig
from chartloom.llm.hashing import WordBloomFilter
from chartloom.llm.phrase_shards import TokenizedLines, decompress_shard
from chartloom.llm.spectrum import (
    _find_null_vector,
    _characteristic_polynomial_mod,
    find_positive_root,
    count_roots_above,
)
from chartloom.llm.substring_dedup import WindowConfig, _group_windows_locally
from tests.llm.test_substring_dedup import brute_force
from tests.llm.test_whitening import reference_characteristic_polynomial

deterministic_settings = settings(
    max_examples=80, deadline=None, derandomize=True, database=None
)

# Use a small vocabulary so that n-grams repeat. No-break spaces and unit separators are not word delimiters.
WORDS = st.sampled_from(["a", "a", "A", "b", "b", "É", "x\xa0y", "\x1f", "\x00"])
SEPARATORS = st.sampled_from(
    [" ", " ", " ", " ", "\t", "  ", ". ", "\n", "\x0b", "\r\n"]
)
TEXTS = st.lists(st.tuples(WORDS, SEPARATORS).map("".join), max_size=25).map("".join)
FACTORS = st.integers(1, 5).flatmap(
    lambda n: st.lists(
        st.lists(st.integers(-3, 3), min_size=n, max_size=n), min_size=1, max_size=6
    )
)


@deterministic_settings
@given(TEXTS, st.integers(1, 6), st.integers(1, 7))
def test_identical_windows_have_same_sketch_key_at_any_position(
    text, width, anchor_words
):
    words, key_by_window = text.encode().split(), {}
    keys = WindowConfig(width, anchor_words).sketch_keys(words)
    assert len(keys) == max(0, len(words) - width + 1)
    assert all(
        key_by_window.setdefault(tuple(words[i : i + width]), key) == key
        for i, key in enumerate(keys)
    )


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 3), TEXTS), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_local_grouping_marks_exactly_the_windows_seen_in_earlier_documents(
    rows, width
):
    config = WindowConfig(width)
    flags = [
        [True] * len(set(config.sketch_keys(text.encode().split()))) for _, text in rows
    ]
    ranks, texts = zip(*rows, strict=True)
    columns = {
        "rank": list(ranks),
        "text_hash": np.arange(len(rows)),
        "text": list(texts),
    }
    batch = pa.record_batch(
        columns | {"is_repeated": pa.array(flags, pa.list_(pa.bool_()))}
    )
    removed = [set() for _ in rows]
    for row in _group_windows_locally(batch, config).to_pylist():
        if row["start"] is None:
            removed[row["text_hash"]].update(
                start + offset for start in row["more"] for offset in range(width)
            )
    assert removed == [set(indices) for _, indices, _ in brute_force(rows, width)]


@deterministic_settings
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 4))
def test_mining_shards_with_local_support_finds_all_frequent_phrases(
    texts, min_support
):
    lowercased = ".".join(texts).replace("A", "a")
    segments = [
        re.findall("[^ \t]+", segment) for segment in re.split("[.\n-\r]", lowercased)
    ]
    ngrams = (
        words[i : i + n]
        for words in segments
        for n in range(2, 6)
        for i in range(len(words) - n + 1)
    )
    expected_counts = Counter(" ".join(ngram).encode() for ngram in ngrams)

    config = MiningConfig(min_support)
    match_all_filter = WordBloomFilter(np.array([2**64 - 1], np.uint64))
    shards = [
        pa.table(
            TokenizedLines.of_pieces([text.encode()]).stubs_by_band(
                5, 1, match_all_filter
            )
        )
        for text in texts
    ]
    sizes = [sum(shard["pairs"].to_pylist()) for shard in shards]
    candidates, actual_counts = set(), Counter()
    for shard, size in zip(shards, sizes, strict=True):
        local_support = config.local_support(size, max(sum(sizes), 1))
        lines = TokenizedLines.parse(b"".join(decompress_shard(shard)))
        candidates.update(
            phrase_shards.mine_frequent_phrases(lines, local_support)[
                "phrase"
            ].to_pylist()
        )
    for shard in shards:
        actual = phrase_shards.count(decompress_shard(shard), sorted(candidates))
        actual_counts.update(dict(zip(*actual.to_pydict().values(), strict=True)))
    actual, expected = (
        {pair for pair in counts.items() if pair[1] >= min_support}
        for counts in (actual_counts, expected_counts)
    )
    assert actual == expected


@deterministic_settings
@given(FACTORS, st.sampled_from([2, 3, 7, 2**31 - 1]))
def test_hessenberg_polynomial_handles_zero_pivots_modulo_prime(factor, prime):
    matrix = np.array(factor, object).T @ np.array(factor, object)
    assert _characteristic_polynomial_mod(matrix, prime) == [
        term % prime for term in reference_characteristic_polynomial(matrix)
    ]


@deterministic_settings
@given(FACTORS)
def test_eigenpairs_are_correct_for_singular_matrices_and_repeated_eigenvalues(factor):
    matrix = np.array(factor, object).T @ np.array(factor, object)
    polynomial = reference_characteristic_polynomial(matrix)
    float_matrix = matrix.astype(float)
    rank = count_roots_above(polynomial, Fraction(0))
    assert rank == np.linalg.matrix_rank(float_matrix)
    for k, expected in enumerate(
        np.linalg.eigvalsh(float_matrix)[::-1][:rank], start=1
    ):
        root = find_positive_root(polynomial, k)
        vector = _find_null_vector(matrix, root, seed=k)
        assert abs(float(root) - expected) < 1e-9
        assert np.allclose(
            float_matrix @ vector, float(root) * vector, rtol=0, atol=1e-11
        )
