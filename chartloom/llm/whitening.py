"""PCA whitening of embeddings: project vectors onto their principal components and scale to unit variance.

Vectors are quantized to integers so that their sums and products aggregate exactly in any order. The model is
therefore independent of partitioning, and `spectrum` can decompose the scatter matrix without rounding it.
Only that matrix (dimension x dimension) is collected to the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chartloom.llm.batches import Batches, batch_udf, map_batches
from chartloom.llm.spectrum import leading_eigenpairs
from chartloom.operators.frames import exprs
from chartloom.runtime.filesystem import Location

# A double can sum _ROWS_PER_PRODUCT products of two _LIMB_BITS-bit limbs without rounding.
_LIMB_BITS = 20
_ROWS_PER_PRODUCT = 2**12
_DIGIT_BITS = 62


def quantize_vectors(vectors_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, x), quantizing each element c of `embedding` to floor(scale * c), clamped to bigint.

    Vectors that are null or contain a null or non-finite element are dropped. Null and duplicate IDs are
    preserved, and other columns are ignored.
    """
    # Unlike a lambda, array_contains supports codegen. With a null element and no match it returns null, not false.
    is_finite = " AND ".join(
        f"NOT array_contains(embedding, float('{value}'))"
        for value in ("nan", "inf", "-inf")
    )
    quantized_sql = f"transform(embedding, c -> floor({int(scale)}D * double(c))) AS x"
    return vectors_df.where(is_finite).selectExpr("vec_id", quantized_sql)


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == width).all():
        return vectors.flatten().to_numpy().reshape(len(vectors), width)
    mask = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _split_digits(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into base 2**bits digits, least significant first. The last digit carries the sign."""
    digits = []
    while values.min() < -(1 << bits) or values.max() >= 1 << bits:
        digits.append(values & ((1 << bits) - 1))
        values = values >> bits
    return [*digits, values]


def _compute_moments(quantized_df: DataFrame) -> np.ndarray:
    """Compute the exact sum of the outer products of (1, x) with itself: the count, sums and cross products.

    Each task grows its matrix as it encounters longer vectors, which avoids a pass to determine the dimension.
    """

    def accumulate_moments(batches: Batches) -> Batches:
        total = np.zeros((1, 1), object)
        for batch in batches:
            width = max(
                len(total) - 1, pc.max(pc.list_value_length(batch["x"])).as_py() or 0
            )
            if width >= len(total):
                previous = total
                total = np.zeros((width + 1, width + 1), object)
                total[: len(previous), : len(previous)] = previous
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                augmented = np.insert(
                    _to_padded_matrix(
                        batch["x"].slice(start, _ROWS_PER_PRODUCT), width
                    ),
                    0,
                    1,
                    axis=1,
                )
                limbs = enumerate(
                    limb.astype(float) for limb in _split_digits(augmented, _LIMB_BITS)
                )
                for (i, left), (j, right) in product(limbs, repeat=2):
                    total += (left.T @ right).astype(np.int64).astype(
                        object
                    ) << _LIMB_BITS * (i + j)
        for position, digit in enumerate(_split_digits(total, _DIGIT_BITS)):
            i, j = np.triu_indices(len(total))
            columns = {
                "i": i,
                "j": j,
                "place": np.full(len(i), position),
                "digit": digit[i, j].astype(np.int64),
            }
            yield pa.record_batch(columns)

    partial_sums_df = map_batches(
        quantized_df.select("x"),
        accumulate_moments,
        "i bigint, j bigint, place bigint, digit bigint",
    )
    digit_sums = (
        partial_sums_df.groupBy("i", "j", "place")
        .agg(*exprs("sum(CAST(digit AS decimal(28)))"))
        .collect()
    )
    size = 1 + max((row.j for row in digit_sums), default=0)
    upper_triangle = np.zeros((size, size), object)
    for i, j, position, digit in digit_sums:
        upper_triangle[i, j] += int(digit) << _DIGIT_BITS * position
    return upper_triangle + np.triu(upper_triangle, 1).T


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on `n` vectors with per-dimension `sums`.

    `components` has one column per principal component, in descending order of variance. `explained` holds
    each component's explained variance ratio.
    """

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: tuple[float, ...]
    explained: tuple[float, ...]

    @classmethod
    def fit(cls, quantized_df: DataFrame, num_components: int) -> WhiteningModel:
        """Fit on the output of `quantize_vectors`, including duplicates, using population covariance (divisor n).

        Shorter vectors are zero-padded. Zero-variance directions cannot be whitened, so the model may have
        fewer components than requested, and has none for an empty input or a single vector.
        """
        moments = _compute_moments(quantized_df)
        n, sums = moments[0, 0], moments[0, 1:]
        scatter = n * moments[1:, 1:] - np.outer(sums, sums)
        eigenvalues, eigenvectors = leading_eigenpairs(
            quantized_df.sparkSession, scatter, num_components
        )
        variance_stats = (
            tuple(float(value / divisor) for value in eigenvalues)
            for divisor in (n * n, scatter.trace())
        )
        return cls(n, tuple(sums), eigenvectors, *variance_stats)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file so that future vectors can be whitened identically."""
        Location(spark, path).create(
            json.dumps(asdict(self), default=np.ndarray.tolist).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        saved = json.loads(Location(spark, path).read())
        sums, variances, explained = (
            tuple(saved[name]) for name in ("sums", "variances", "explained")
        )
        components = np.array(saved["components"], float).reshape(
            len(sums), len(variances)
        )
        return cls(saved["n"], sums, components, variances, explained)

    def _centre(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors' exact offsets from the floor of the mean, and n times the mean's fractional part."""
        x = _to_padded_matrix(vectors, len(self.sums))
        n = max(self.n, 1)
        mean_floor, remainders = (
            np.array([divmod(total, n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        offset_bound = sum(
            max(int(values.max(initial=0)), -int(values.min(initial=0)))
            for values in (x, mean_floor)
        )
        dtype = (
            np.int64
            if len(mean_floor) * offset_bound * max(offset_bound, n) < 2**63
            else object
        )
        return x.astype(dtype, copy=False) - mean_floor.astype(dtype), remainders

    def _whiten(self, offsets: np.ndarray, remainders: np.ndarray) -> np.ndarray:
        return (
            (offsets.astype(float) - remainders / max(self.n, 1))
            @ self.components
            / np.sqrt(self.variances)
        )

    def _deviations(self, offsets: np.ndarray, remainders: np.ndarray) -> np.ndarray:
        squared_norms, cross_terms = (
            (offsets * other).sum(axis=1).astype(object)
            for other in (offsets, remainders)
        )
        return (
            self.n**2 * squared_norms
            - 2 * self.n * cross_terms
            + math.sumprod(remainders.tolist(), remainders.tolist())
        )

    def transform(self, quantized_df: DataFrame) -> DataFrame:
        """Add the `whitened` array and the exact `deviation` to the output of `quantize_vectors`.

        `deviation` is sum((n*x - sums)**2), or null on bigint overflow. Existing columns with either name are replaced.
        """

        def project(vectors: pa.Array) -> pa.Array:
            centred = self._centre(vectors)
            whitened = self._whiten(*centred)
            deviations = self._deviations(*centred)
            list_offsets = np.arange(len(vectors) + 1) * len(self.variances)
            int64_deviations = pa.array(
                [value if value < 2**63 else None for value in deviations], pa.int64()
            )
            fields = [
                pa.ListArray.from_arrays(list_offsets, whitened.ravel()),
                int64_deviations,
            ]
            return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

        projected = batch_udf(
            quantized_df.sparkSession, "whitened array<double>, deviation bigint"
        )(project)("x")
        return quantized_df.withColumns(
            {name: projected[name] for name in ("whitened", "deviation")}
        )

    def identity_error(self, quantized_df: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        k = len(self.variances)

        def accumulate_moments(batches: Batches) -> Batches:
            total = np.zeros((k + 1, k + 1))
            for batch in batches:
                augmented = np.insert(
                    self._whiten(*self._centre(batch["x"])), 0, 1, axis=1
                )
                total += augmented.T @ augmented
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

        partial_sums_df = map_batches(
            quantized_df.select("x"), accumulate_moments, "cell bigint, value double"
        )
        sums = np.zeros((k + 1, k + 1))
        for flat_index, value in partial_sums_df.groupBy("cell").sum("value").collect():
            sums.flat[flat_index] = value
        means = sums / max(sums[0, 0], 1)
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(abs(covariance - np.eye(k)).max(initial=0))
