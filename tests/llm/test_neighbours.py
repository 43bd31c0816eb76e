"""Tests for the permutation index against brute-force nearest-neighbour search."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm import queries
from chartloom.llm.neighbours import (
    SearchConfig,
    build_index,
    measure_recall,
    search_index,
)
from chartloom.llm.permutations import (
    choose_pivots,
    footrule_distance,
    partition_pivots,
)
from chartloom.llm.reranking import VectorBatch
from chartloom.operators.frames import with_exprs
from tests.llm.corpus import with_colliding_columns
from tests.support import collect_sorted


def embeddings(spark, rows):
    ids, vectors = zip(*rows, strict=True)
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def make_near_duplicate_vectors(num_vectors, every, spread):
    """Return random unit vectors, where one in `every` is the same base vector plus noise of scale `spread`."""
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(num_vectors, 64))
    matrix[::every] = matrix[0] + spread * rng.normal(size=matrix[::every].shape)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def validate_and_compute_recall(result_df, vectors, k):
    """Assert that each query has `k` sorted, correctly scored results and return recall against brute force."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_sorted(result_df):
        assert rank == len(neighbours_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12, abs=1e-12
        )
        neighbours_by_query[query_id].append((-score, vec_id))
    assert sorted(neighbours_by_query) == [i for i in sorted(vectors) if i % 20 == 0]
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == k and neighbours == sorted(neighbours)
        ranked_ids = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:k])
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / (k * len(neighbours_by_query))


def test_footrule_distance_sums_absolute_rank_differences():
    rng = np.random.default_rng(0)
    left, right = (
        np.array([rng.permutation(12)[:5] for _ in range(n)]) for n in (6, 7)
    )

    def get_ranks(prefix):
        return np.array(
            [list(prefix).index(pivot) if pivot in prefix else 5 for pivot in range(12)]
        )

    expected = [
        [np.abs(get_ranks(a) - get_ranks(b)).sum() for b in right] for a in left
    ]
    assert footrule_distance(left, right, 12).tolist() == expected


def test_partitioning_groups_nearby_pivots_and_isolates_large_posting_lists():
    angles = np.radians([0, 180, 10, 170, 5])
    pivots = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    assert partition_pivots(
        pivots, np.array([5, 5, 5, 5, 30]), capacity=10
    ).tolist() == [1, 2, 1, 2, 0]


def test_near_duplicates_share_one_pivot():
    sample = make_near_duplicate_vectors(2048, every=3, spread=0.01)
    pivots = choose_pivots(sample, 256)
    assert len(pivots) == 256 and np.count_nonzero(pivots @ sample[0] > 0.99) == 1


def test_duplicate_vectors_are_pruned_to_smallest_ids():
    ids = np.array([9, 3, 3, 7, 5, 8])
    vectors = VectorBatch(ids, np.array([[1.0, 2.0]] * 5 + [[2.0, 1.0]]))
    assert sorted(ids[vectors.can_rank(2)]) == [3, 5, 7, 8]


@pytest.mark.parametrize("block_rows", [None, 40])
def test_duplicates_of_query_vector_are_ranked_by_ascending_id(spark, block_rows):
    vectors_df = embeddings(
        spark, [(i, [3.0, 4.0] if i % 2 == 0 else [i / 300, -1.0]) for i in range(300)]
    )
    queries_df = vectors_df.where("vec_id IN (2, 200)")
    result_df = search_index(
        build_index(vectors_df), queries_df, 3, SearchConfig(block_rows=block_rows)
    )
    assert collect_sorted(result_df, "query_id", "rank", "vec_id") == [
        (2, 1, 0),
        (2, 2, 4),
        (2, 3, 6),
        (200, 1, 0),
        (200, 2, 2),
        (200, 3, 4),
    ]


def test_recall_on_sample_embeddings(spark, sample, sample_sql):
    vectors = dict(
        collect_sorted(
            sample_sql.run(
                "SELECT vec_id, embedding FROM embeddings WHERE embedding NOT NULL"
            )
        )
    )
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, sample), vectors, 20
        )
        >= 0.9
    )


def test_footrule_distance_selects_rerank_candidates_even_on_small_tables(
    spark, sample
):
    vectors_df = spark.read.parquet(f"{sample}/embeddings.parquet")
    index = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    random_order_expr = "array_sort(sequence(0S, 255S), (a, b) -> int(sign(hash(vec_id, a) - 1D * hash(vec_id, b))))"
    same_first_pivot_expr = f"slice(array_distinct(concat(slice(nearest, 1, 1), {random_order_expr})), 1, {index.prefix})"
    randomized_index = replace(
        index, entries=with_exprs(index.entries, nearest=same_first_pivot_expr)
    )
    results = (
        search_index(variant, queries_df, 20, SearchConfig(recall=0))
        for variant in (index, randomized_index)
    )
    recalls = [
        measure_recall(index, queries_df, result_df, 20) for result_df in results
    ]
    assert recalls[0] > 0.9 and recalls[1] < 0.5


def test_search_prunes_low_norm_vectors_when_norms_vary(spark, caplog):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(8000, 64)) * rng.lognormal(sigma=0.5, size=(8000, 1))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = embeddings(spark, vectors.items())
    with caplog.at_level(logging.INFO, "chartloom.llm.neighbours"):
        result_df = search_index(
            build_index(vectors_df), vectors_df.where("vec_id % 20 = 0"), 20
        )
    assert validate_and_compute_recall(result_df, vectors, 20) >= 0.95
    assert (
        0
        < sum(record.args[0] for record in caplog.records if "postings" in record.msg)
        < 0.7
    )


def test_recall_with_clusters_varying_norms_hot_vector_and_small_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 24))[rng.integers(30, size=4500)] + rng.normal(
        size=(4500, 24)
    )
    matrix *= rng.lognormal(sigma=0.4, size=(4500, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = embeddings(spark, vectors.items())
    index = build_index(vectors_df, pivots=64)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    result_df = search_index(
        index, queries_df, 10, SearchConfig(sample_size=100, block_rows=80)
    )
    recall = validate_and_compute_recall(result_df, vectors, 10)
    assert recall >= 0.9 and measure_recall(
        index, queries_df, result_df, 10
    ) == pytest.approx(recall)


@pytest.mark.parametrize("spread", [0.001, 0.3])
def test_recall_when_one_third_of_vectors_are_near_duplicates(spark, spread):
    vectors = dict(
        enumerate(make_near_duplicate_vectors(21000, every=3, spread=spread).tolist())
    )
    vectors_df = embeddings(spark, vectors.items())
    result_df = search_index(
        build_index(vectors_df), vectors_df.where("vec_id % 20 = 0"), 20
    )
    assert validate_and_compute_recall(result_df, vectors, 20) >= 0.95


def test_near_duplicates_reach_full_recall_in_one_search_pass(spark):
    vectors = dict(
        enumerate(make_near_duplicate_vectors(4000, every=20, spread=0.01).tolist())
    )
    vectors_df = embeddings(spark, vectors.items())
    result_df = search_index(
        build_index(vectors_df, pivots=32),
        vectors_df.where("vec_id % 20 = 0"),
        5,
        SearchConfig(recall=0),
    )
    assert validate_and_compute_recall(result_df, vectors, 5) == 1


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (2, [-1.0]),
        (1, [0.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)),
    ]
    vectors_df = with_colliding_columns(
        embeddings(spark, rows), ["nearest", "pivot", "score", "rank", "query_id"]
    )
    result_df = search_index(
        build_index(vectors_df, postings=1),
        vectors_df.where("vec_id % 20 = 0"),
        20,
        SearchConfig(reach=0),
    )
    assert collect_sorted(result_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 4, 2.0),
        (0, 3, 1, 0.0),
        (0, 4, 2, -1.0),
    ]


def test_empty_input_returns_empty_result_with_expected_schema(spark):
    empty_df = embeddings(spark, [(0, [1.0])]).limit(0)
    result_df = search_index(build_index(empty_df), empty_df, 20)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.isEmpty()
