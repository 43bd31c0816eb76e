"""Ridge logistic regression."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, expr, lit
from pyspark.sql.types import StructField, StructType

from chartloom.runtime.scratch import new_scratch_path

# Log odds beyond this give a probability of exactly 0 or 1 in double precision.
_SATURATED_LOG_ODDS = 1000.0

_SCALING_ROW_VALUE = 1e7


@dataclass(frozen=True)
class LogisticFit:
    intercept: float
    coefficients: list[float]


def sigmoid_sql(log_odds: str) -> str:
    """Return the logistic function as a SQL expression."""
    return f"1 / (1 + exp(-({log_odds})))"


def with_sparse_features(df: DataFrame, num_features: int) -> DataFrame:
    """Convert `entries`, an array of (slot, value) sorted by slot, into the sparse vector `features`.

    Spark SQL cannot construct a vector, but it can write the underlying struct. Writing that to Parquet and
    reading it back with a vector schema avoids serialising rows through Python.
    """
    vector_struct = f"struct(0Y AS type, {num_features} AS size, entries.slot AS indices, entries.value AS values)"
    path = new_scratch_path(df.sparkSession, "vectors")
    df.selectExpr("*", f"{vector_struct} AS features").drop("entries").write.parquet(
        path
    )
    schema = StructType(
        [*df.drop("entries").schema, StructField("features", VectorUDT())]
    )
    return df.sparkSession.read.schema(schema).parquet(path)


def _build_scaling_row(
    spark: SparkSession, num_features: int, penalty: float
) -> DataFrame:
    """Build a synthetic row with large values and negligible weight that changes feature variance, not the fit.

    MLlib divides each feature by its standard deviation, which is near 0 for a rare feature. The penalty
    then becomes ill-conditioned and the line search fails on the first step. This row increases each
    feature's variance by the curvature that the penalty adds to the loss.
    """
    return spark.range(0, 1, 1, 1).select(
        array_to_vector(array_repeat(lit(_SCALING_ROW_VALUE), num_features)).alias(
            "features"
        ),
        lit(False).alias("label"),
        lit(4 * penalty / _SCALING_ROW_VALUE**2).alias("weight"),
    )


def fit_logistic(
    training_df: DataFrame, num_features: int, penalty: float, tolerance: float = 1e-6
) -> LogisticFit:
    """Minimise the summed log loss plus `penalty` / 2 times the sum of squared coefficients.

    `training_df` has `features` (a vector or array of `num_features` doubles), a boolean `label`, and `weight`,
    the number of observations per row. The intercept is not penalised and features are not standardised.
    Single-class input gives a model that predicts that class with probability 1; empty input gives 0.5.
    """
    total_weight, positive_weight = training_df.selectExpr(
        "sum(weight)", "sum(if(label, weight, 0))"
    ).first()
    if not total_weight:
        return LogisticFit(0.0, [0.0] * num_features)
    if positive_weight in (0, total_weight):
        return LogisticFit(
            _SATURATED_LOG_ODDS if positive_weight else -_SATURATED_LOG_ODDS,
            [0.0] * num_features,
        )
    if not num_features:
        return LogisticFit(
            math.log(positive_weight / (total_weight - positive_weight)), []
        )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        maxIter=500,
        tol=tolerance,
        family="binomial",
    )
    if training_df.schema["features"].dataType == VectorUDT():
        training_df = training_df.unionByName(
            _build_scaling_row(training_df.sparkSession, num_features, penalty)
        )
    else:
        training_df = training_df.withColumn("features", array_to_vector("features"))
    model = estimator.fit(
        training_df.select("features", expr("double(label) AS label"), "weight")
    )
    return LogisticFit(float(model.intercept), model.coefficients.toArray().tolist())
