"""Tests for embedding whitening and its exact eigensolver against reference calculations and NumPy."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm import queries
from chartloom.llm.spectrum import (
    characteristic_polynomial,
    leading_eigenpairs,
    find_positive_root,
    count_roots_above,
)
from chartloom.llm.whitening import WhiteningModel, quantize_vectors
from tests.llm.corpus import with_colliding_columns
from tests.support import collect_sorted


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return with_colliding_columns(
        spark.createDataFrame(table),
        ["x", "n", "whitened", "deviation", "component", "c"],
    )


def run_query(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    return queries.whitened_embeddings(spark, str(tmp_path)).toArrow()


def is_valid_vector(vector):
    return vector is not None and all(
        c is not None and math.isfinite(c) for c in vector
    )


def assert_matches_numpy(result, rows):
    valid_rows = sorted(
        (row for row in rows if is_valid_vector(row[1])),
        key=lambda row: (row[0] is not None, row[0]),
    )
    quantized = [tuple(math.floor(256 * c) for c in vector) for _, vector in valid_rows]
    dim = max(map(len, quantized))
    x, x_fit = (
        np.array([x + (0,) * (dim - len(x)) for x in points])
        for points in (quantized, set(quantized))
    )
    eigenvalues, eigenvectors = (
        array[..., :-5:-1] for array in np.linalg.eigh(np.cov(x_fit.T, bias=True))
    )
    expected_whitened = (x - x_fit.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    deviations = ((len(x_fit) * x - x_fit.sum(axis=0)) ** 2).sum(axis=1)

    actual_rows = collect_sorted(result)
    vec_ids = (row[0] for row in valid_rows)
    expected_rows = [
        (vec_id, k, len(x_fit), deviation)
        for vec_id, deviation in zip(vec_ids, deviations, strict=True)
        for k in (1, 2, 3, 4)
    ]
    assert [row[:4] for row in actual_rows] == expected_rows
    whitened, explained, error = (
        np.array([row[4:] for row in actual_rows]).reshape(-1, 4, 3).transpose(2, 0, 1)
    )
    assert whitened * np.sign(
        (whitened * expected_whitened).sum(axis=0)
    ) == pytest.approx(expected_whitened, abs=1e-9)
    assert np.allclose(explained, eigenvalues / x_fit.var(axis=0).sum(), rtol=1e-10)
    assert len(np.unique(error)) == 1 and error.max() < 1e-12


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm in integer arithmetic."""
    coefficients, power = [1], np.zeros_like(matrix)
    for k in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // k)
    return coefficients


@pytest.mark.parametrize("density", [1, 0.15])
def test_characteristic_polynomial_is_exact_for_entries_over_64_bits(spark, density):
    rng = np.random.default_rng(1)
    factor = (
        rng.integers(-(2**50), 2**50, (9, 11)) * (rng.random((9, 11)) < density)
    ).astype(object)
    matrix = factor.T @ factor
    assert characteristic_polynomial(
        spark, matrix
    ) == reference_characteristic_polynomial(matrix)


def test_roots_are_counted_with_multiplicity_and_computed_to_high_precision():
    roots = [10**30 + 1, 10**30, 8, 8, 8, 4, 0]
    polynomial = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    assert [
        count_roots_above(polynomial, Fraction(bound)) for bound in (0, 4, 7, 8, 10**30)
    ] == [6, 5, 5, 2, 1]
    for rank, root in enumerate(roots[:-1], start=1):
        assert (
            0
            < abs(find_positive_root(polynomial, rank) - root)
            < Fraction(root, 10**45)
        )


def test_eigenvalues_equal_in_float64_have_distinct_eigenvectors(spark):
    matrix = np.array([[10**25, 1, 0], [1, 10**25, 0], [0, 0, 3]], object)
    eigenvalues, eigenvectors = leading_eigenpairs(spark, matrix, 5)
    assert [round(value) for value in eigenvalues] == [10**25 + 1, 10**25 - 1, 3]
    sqrt_half = math.sqrt(0.5)
    expected = [[sqrt_half, sqrt_half, 0], [sqrt_half, -sqrt_half, 0], [0, 0, 1]]
    assert abs(eigenvectors.T @ expected) == pytest.approx(np.eye(3), abs=1e-15)


def test_equal_variances_yield_orthonormal_basis_and_zero_variance_yields_null(
    spark, tmp_path
):
    vertices = 5 + np.vstack([np.eye(3, 5), -np.eye(3, 5)])
    result = run_query(spark, tmp_path, enumerate(vertices.tolist()))
    assert all(
        (value is None) == (k == 4)
        for k, value in collect_sorted(result, "component", "whitened")
    )
    assert dict(collect_sorted(result, "component", "explained")) == {
        1: 1 / 3,
        2: 1 / 3,
        3: 1 / 3,
        4: 0,
    }
    assert max(result["identity_error"].to_pylist()) < 1e-14


def test_drops_invalid_vectors_pads_short_vectors_and_fits_on_distinct_vectors(
    spark, tmp_path
):
    vectors = (
        np.random.default_rng(2).standard_normal((40, 6)) * [9, 5, 3, 2, 1, 0.5] + 100
    ).tolist()
    invalid_rows = [
        (50, None),
        (51, [None] * 6),
        (52, [math.nan] * 6),
        (53, [1, 2, 3, 4, 5, -math.inf]),
    ]
    edge_case_rows = [
        (None, vectors[1]),
        (60, [-0.0] * 6),
        (61, [0.0] * 6),
        (62, []),
        (63, [-1e-9, 2.5]),
    ]
    rows = [
        *enumerate(vectors),
        *invalid_rows,
        *edge_case_rows,
        *((100 + i, vectors[0]) for i in range(30)),
    ]
    assert_matches_numpy(run_query(spark, tmp_path, rows), rows)


def test_large_values_are_summed_exactly_regardless_of_partitioning(spark):
    rows = [(i, [2.0**53 + 2 * (i % 5), i * i, -(2.0**54)]) for i in range(50)]
    rows.append(rows[7])
    quantized_df = quantize_vectors(embeddings(spark, rows))
    model, refit_model = (
        WhiteningModel.fit(quantized_df.repartition(num_partitions), 3)
        for num_partitions in (1, 7)
    )
    assert (
        model.sums
        == refit_model.sums
        == tuple(sum(int(256 * v[k]) for _, v in rows) for k in range(3))
    )
    assert (model.n, len(model.variances)) == (51, 2) and np.array_equal(
        model.components, refit_model.components
    )
    assert (
        model.identity_error(quantized_df)
        < 1e-12
        < model.identity_error(quantized_df.where("vec_id < 9"))
    )

    with_outlier_df = quantize_vectors(embeddings(spark, [rows[0], (1, [1e300, 0, 0])]))
    inlier_deviation = sum(
        (51 * int(256 * c) - total) ** 2
        for c, total in zip(rows[0][1], model.sums, strict=True)
    )
    assert collect_sorted(model.transform(with_outlier_df), "vec_id", "deviation") == [
        (0, inlier_deviation),
        (1, None),
    ]


def test_empty_input_returns_no_rows_and_single_distinct_vector_whitens_to_null(
    spark, tmp_path
):
    assert run_query(spark, tmp_path / "none", []).num_rows == 0
    assert (
        collect_sorted(run_query(spark, tmp_path / "one", [(1, [0.5])] * 2))
        == [(1, 1, 1, 0, None, 0.0, 0.0)] * 2
    )


def test_loaded_model_matches_fitted_model_on_new_vectors(spark, tmp_path):
    vectors = np.random.default_rng(4).standard_normal((30, 5)).tolist()
    ragged_rows = [
        (i, vector[: 2 + i // 8] + [0.0]) for i, vector in enumerate(vectors)
    ]
    model = WhiteningModel.fit(quantize_vectors(embeddings(spark, ragged_rows)), 3)
    model.save(spark, str(tmp_path / "model.json"))
    loaded = WhiteningModel.load(spark, str(tmp_path / "model.json"))
    assert len(loaded.sums) == 6 and loaded.explained == model.explained

    unseen_df = quantize_vectors(embeddings(spark, [(1, [0.25] * 9), (2, [-1.0])]))
    actual, expected = (
        collect_sorted(m.transform(unseen_df), "vec_id", "deviation", "whitened")
        for m in (loaded, model)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.allclose(
        [row[2] for row in actual], [row[2] for row in expected], rtol=1e-14, atol=0
    )


def test_whitened_embeddings_query_matches_numpy(spark, sample, sample_sql):
    rows = sample_sql.run("SELECT vec_id, embedding FROM embeddings").to_pylist()
    assert_matches_numpy(
        queries.whitened_embeddings(spark, sample),
        [tuple(row.values()) for row in rows],
    )
