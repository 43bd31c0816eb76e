"""Eigendecomposition of a positive semi-definite integer matrix via its exact characteristic polynomial.

The polynomial is computed modulo many primes, one per Spark row, and reconstructed with the Chinese remainder
theorem. Each requested root is then isolated in exact arithmetic and its eigenvector found by inverse
iteration, again one per row. Rounding is deferred to the end, so close and tiny eigenvalues can be resolved.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from chartloom.llm.batches import Batches, map_batches

# Ensures that the product of two residues plus a third fits in 63 bits.
_PRIME_LIMIT = 2**31
_ROOT_PRECISION_BITS = 160
_INVERSE_ITERATIONS = 3
# Roughly one second of arithmetic on matrix entries, enough to justify a separate task.
_STEPS_PER_TASK = 5 * 10**7
_DECIMAL_STEP_COST = 20


def _generate_primes() -> Iterator[int]:
    divisors = np.arange(3, math.isqrt(_PRIME_LIMIT) + 1, 2)
    return (
        n
        for n in range(_PRIME_LIMIT - 1, _PRIME_LIMIT // 2, -2)
        if (n % divisors).all()
    )


def _parallel_map(
    spark: SparkSession, func: Callable, inputs: Sequence[int], steps_per_call: int
) -> list:
    """Map `func` over `inputs` on Spark, preserving order. The estimated `steps_per_call` sets the task count."""

    def apply_func(batches: Batches) -> Batches:
        for batch in batches:
            values = [pickle.dumps(func(inputs[i])) for i in batch["id"].to_pylist()]
            yield batch.append_column("value", pa.array(values, pa.binary()))

    num_partitions = max(
        1, min(len(inputs), len(inputs) * steps_per_call // _STEPS_PER_TASK)
    )
    results_df = map_batches(
        spark.range(0, len(inputs), 1, num_partitions),
        apply_func,
        "id bigint, value binary",
    )
    return [pickle.loads(value) for _, value in sorted(results_df.collect())]


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce `matrix` to upper Hessenberg form using similarity transformations modulo `prime`."""
    h = (matrix % prime).astype(np.int64)
    for row in range(1, len(h) - 1):
        pivots = row + np.flatnonzero(h[row:, row - 1])
        if not len(pivots):
            continue
        swap = [row, pivots[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[row + 1 :, row - 1] * pow(int(h[row, row - 1]), -1, prime) % prime
        h[row + 1 :] = (h[row + 1 :] - factors[:, None] * h[row]) % prime
        h[:, row] = (
            h[:, row] + (h[:, row + 1 :] * factors % prime).sum(axis=1)
        ) % prime
    return h


def _characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the polynomial modulo `prime` by expanding each leading Hessenberg minor along its last column."""
    h = _reduce_to_hessenberg(matrix, prime)
    minors = np.zeros((len(h) + 1, len(h) + 1), np.int64)
    minors[0, -1] = 1
    subdiag_products = np.ones(len(h), np.int64)
    for k in range(len(h)):
        subdiag_products[:k] = subdiag_products[:k] * h[k, k - 1] % prime
        weights = h[: k + 1, k] * subdiag_products[: k + 1] % prime
        weighted_sum = (weights[:, None] * minors[: k + 1] % prime).sum(axis=0)
        minors[k + 1] = (np.roll(minors[k], -1) - weighted_sum) % prime
    return minors[-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of det(xI - matrix), highest degree first. Matrix entries are Python integers.

    The coefficient magnitudes sum to the product of all (1 + eigenvalue), which is bounded using the mean
    eigenvalue.
    """
    size = len(matrix)
    bound = 2 * (2 + int(matrix.trace()) // max(size, 1)) ** size
    primes = []
    modulus = 1
    prime_iter = _generate_primes()
    while modulus <= bound:
        primes.append(next(prime_iter))
        modulus *= primes[-1]

    crt_sum = np.zeros(size + 1, object)
    residues = _parallel_map(
        spark, partial(_characteristic_polynomial_mod, matrix), primes, size**3
    )
    for prime, coefficients in zip(primes, residues, strict=True):
        cofactor = modulus // prime
        crt_sum += np.array(coefficients, object) * (
            cofactor * pow(cofactor, -1, prime)
        )
    return ((crt_sum + modulus // 2) % modulus - modulus // 2).tolist()


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield the polynomial's value and derivatives at `point`, each scaled by a positive factor."""
    terms = [
        coefficient * point.denominator**power
        for power, coefficient in enumerate(polynomial)
    ]
    while terms:
        for i in range(1, len(terms)):
            terms[i] += terms[i - 1] * point.numerator
        yield terms.pop()


def count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count roots above `point` with multiplicity. Descartes' rule of signs is exact when all roots are real."""
    signs = [term > 0 for term in _taylor_coefficients(polynomial, point) if term]
    return sum(left != right for left, right in pairwise(signs))


def find_positive_root(polynomial: Sequence[int], rank: int) -> Fraction:
    """Approximate the `rank`-th largest root. The result is never an integer, and so never an exact root.

    Bisection uses root counts until the interval isolates the root, then switches to the polynomial's sign.
    """
    low = Fraction(0)
    high = Fraction(2 ** polynomial[1].bit_length())
    roots_above_low = count_roots_above(polynomial, low)
    roots_above_high = 0
    while (high - low) * 2**_ROOT_PRECISION_BITS > low or high - low > 1:
        mid = (low + high) / 2
        if roots_above_low - roots_above_high == 1:
            roots_above_mid = roots_above_high + (
                next(_taylor_coefficients(polynomial, mid)) * (-1) ** rank > 0
            )
        else:
            roots_above_mid = count_roots_above(polynomial, mid)
        if roots_above_mid >= rank:
            low, roots_above_low = mid, roots_above_mid
        else:
            high, roots_above_high = mid, roots_above_mid
    return (low + high) / 2


def _find_null_vector(matrix: np.ndarray, root: Fraction, seed: int) -> np.ndarray:
    """Find an approximate null vector of the nearly singular `matrix - root * I` by inverse iteration."""
    size = len(matrix)
    to_decimal = np.frompyfunc(Decimal, 1, 1)
    with localcontext(
        prec=(int(matrix.trace()) * root.denominator).bit_length() // 3 + 40
    ):
        lu = to_decimal(matrix)
        permutation = np.arange(size)
        lu[permutation, permutation] -= Decimal(root.numerator) / root.denominator
        for k in range(size):
            swap = [k, k + np.argmax(abs(lu[k:, k]))]
            lu[swap], permutation[swap] = lu[swap[::-1]], permutation[swap[::-1]]
            lu[k + 1 :, k] /= lu[k, k]
            lu[k + 1 :, k + 1 :] -= np.outer(lu[k + 1 :, k], lu[k, k + 1 :])

        vector = to_decimal(np.random.default_rng(seed).standard_normal(size))
        for _ in range(_INVERSE_ITERATIONS):
            vector = vector[permutation]
            for k in range(size):
                vector[k + 1 :] -= lu[k + 1 :, k] * vector[k]
            for k in reversed(range(size)):
                vector[k] /= lu[k, k]
                vector[:k] -= lu[:k, k] * vector[k]
            vector /= max(abs(vector))
        return vector.astype(float)


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, k: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to `k` of the largest positive eigenvalues and their unit eigenvectors as columns.

    Repeated eigenvalues get an arbitrary but deterministic orthonormal basis of their eigenspace. The
    largest-magnitude entry of each eigenvector is positive.
    """
    polynomial = characteristic_polynomial(spark, matrix)
    ranks = range(1, min(k, count_roots_above(polynomial, Fraction(0))) + 1)
    if not ranks:
        return [], np.zeros((len(matrix), 0))

    def compute_eigenpair(rank: int) -> tuple[Fraction, np.ndarray]:
        root = find_positive_root(polynomial, rank)
        return root, _find_null_vector(matrix, root, seed=rank)

    eigenpairs = _parallel_map(
        spark, compute_eigenpair, ranks, _DECIMAL_STEP_COST * len(matrix) ** 3
    )
    vectors = np.linalg.qr(np.column_stack([vector for _, vector in eigenpairs])).Q
    largest_entries = vectors[abs(vectors).argmax(axis=0), range(len(eigenpairs))]
    return [root for root, _ in eigenpairs], vectors * np.sign(largest_entries)
