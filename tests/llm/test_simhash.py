"""Tests for SimHash clustering against a brute-force reference and for the Golay key collision guarantee."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
import xxhash

from chartloom.llm import queries
from chartloom.llm.components import connected_components
from chartloom.llm.golay import MAX_DISTANCE, compute_fuzzy_keys, find_nearby_codewords
from chartloom.llm.simhash import (
    build_bounded_buckets,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_colliding_columns,
)
from tests.support import make_df, collect_sorted


def plain_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_component_labels(labels, fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.array(labels)
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def flip_random_bits(value, num_bits, rng):
    flipped = value % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    return flipped - 2**64 * (flipped >= 2**63)


def test_fingerprints_match_reference_implementation():
    texts = [row[1] for row in make_edge_case_rows()] + [
        "One",
        "É\x0bTwo\x1cthree\x85",
        "a b c d",
        "a b c d e",
        "a " * 9,
    ]
    assert [fingerprint((text or "").encode(), 4) % 2**64 for text in texts] == [
        *map(plain_fingerprint, texts)
    ]


def test_words_within_hamming_distance_two_share_a_codeword_for_all_syndromes():
    words = np.arange(2048) | 2741 << 11
    codewords = find_nearby_codewords(words)
    assert Counter((codewords >= 0).sum(axis=1).tolist()) == {1: 277, 6: 1771}
    for first_bit, second_bit in combinations_with_replacement(range(23), 2):
        neighbor_codewords = find_nearby_codewords(
            words ^ (1 << first_bit | 1 << second_bit)
        )
        assert (
            (
                (codewords[:, :, None] == neighbor_codewords[:, None])
                & (codewords[:, :, None] >= 0)
            )
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize("distance", range(MAX_DISTANCE + 1))
def test_fingerprints_within_distance_share_a_fuzzy_key(distance):
    rng = random.Random(distance)
    for _ in range(300):
        value = rng.getrandbits(64) - 2**63
        keys = [
            set(compute_fuzzy_keys(np.array([x]), distance)[0])
            for x in (value, flip_random_bits(value, distance, rng))
        ]
        assert keys[0] & keys[1]


@pytest.mark.parametrize("block_rows, cluster", [(16_384, 2000), (8, 300)])
def test_linked_components_match_brute_force_with_and_without_tiling(
    spark, block_rows, cluster
):
    rng = random.Random(5)
    values = [0, -1, *(rng.getrandbits(63) for _ in range(100))]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], rng.choice([3, 4, 4, 4, 4, 5]), rng))
    values = sorted(
        {
            *values,
            *(
                flip_random_bits(values[2], rng.randint(1, 7), rng)
                for _ in range(cluster)
            ),
        }
    )

    edges_df = link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(values)), 4, block_rows
    )
    roots = zip(values, brute_force_component_labels(values, values, 4), strict=True)
    assert collect_sorted(connected_components(edges_df)) == [
        (node, root) for node, root in roots if node != root
    ]


def test_splitting_skewed_bucket_of_dissimilar_fingerprints_limits_replication_to_five(
    spark,
):
    skewed_df = spark.range(4000).selectExpr(
        "shiftleft(xxhash64(id), 46) AS fingerprint"
    )
    count_dfs = (
        build_bounded_buckets(skewed_df, 4, block_rows).groupBy("bucket").count()
        for block_rows in (4000, 400)
    )
    unsplit_sizes, split_sizes = (df.toArrow()["count"].to_numpy() for df in count_dfs)
    assert unsplit_sizes.max() == 4000 and split_sizes.max() < 1300
    assert (
        split_sizes.sum()
        <= unsplit_sizes.sum() + 4 * unsplit_sizes[unsplit_sizes > 400].sum()
    )


def test_connected_components_handles_long_paths_and_star_graph(large_spark):
    path = random.Random(1).sample(range(400), 400)
    edges = [
        *pairwise(path),
        *pairwise(range(500, 700)),
        *((9000, node) for node in range(1000, 1500)),
        (5, 5),
    ]
    actual = collect_sorted(
        connected_components(make_df(large_spark, "node bigint, other bigint", edges))
    )
    assert Counter(root for _, root in actual) == {0: 399, 500: 199, 1000: 500}


def test_sample_corpus_clusters_match_brute_force(spark, sample, sample_sql):
    doc_ids, texts = zip(
        *collect_sorted(sample_sql.run("SELECT doc_id, text FROM documents")),
        strict=True,
    )
    fingerprints = [plain_fingerprint(text) for text in texts]
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        brute_force_component_labels(doc_ids, fingerprints, 4),
        strict=True,
    )
    assert collect_sorted(
        queries.near_duplicates(spark, sample), "doc_id", "fingerprint", "component_id"
    ) == [*expected]


def test_drop_near_duplicates_keeps_one_document_per_cluster_with_edge_cases(spark):
    long_rows = [
        (20, make_random_text(20, 3000)),
        (21, make_random_text(20, 3000) + " and more"),
        (22, make_random_text(22, 3000)),
    ]
    docs_df = with_colliding_columns(
        documents(spark, make_edge_case_rows() + long_rows)
    )
    deduplicated = drop_near_duplicates(docs_df).toArrow()
    assert deduplicated.column_names == docs_df.columns
    assert collect_sorted(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in (None, -9, 1, 4, 5, 6, 20, 22)
    ]
