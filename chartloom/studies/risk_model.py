"""Logistic regression risk model trained on each person's records before their index date.

Features are stored in long format (person_id, feature, kind, value), so absent features take no space. There is
no feature selection: all features are fitted as sparse vectors, and only regularization keeps rare ones from
overfitting. The model is also a table, with one row per feature, so it can be inspected, saved, and applied to
another site's data with a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartloom.derived.events import select_events
from chartloom.functions.literals import to_ddl, literal
from chartloom.operators.frames import exprs, literal_table, union_all, with_exprs
from chartloom.operators.joins import lookup
from chartloom.operators.numbering import number_rows
from chartloom.operators.regression import (
    fit_logistic,
    sigmoid_sql,
    with_sparse_features,
)
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import VISIT
from chartloom.schemas.concepts import FEMALE
from chartloom.sources.database import Tables
from chartloom.studies.covariates import (
    IS_ZERO_IMPUTED,
    BASELINE_DAYS,
    get_events_before_index,
    get_demographics,
    history,
    summarise_history,
)
from chartloom.vocabulary.hierarchy import expand_to_ancestors

_TERM_COLUMNS = {
    "feature": "string",
    "centre": "double",
    "scale": "double",
    "coefficient": "double",
}
_INTERCEPT = "(intercept)"

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Clip scaled values to this magnitude to limit the influence of outliers.
_CLIP_LIMIT = 3
# Age predicts nearly every outcome. Scaling it up weakens the regularization of its coefficient.
_AGE_SCALE_FACTOR = 5

# Counts and results are long-tailed, so apply a log-like transform.
_TRANSFORMED_VALUE = "if(kind IN ('count', 'result'), asinh(value), value)"
_SCALED_VALUE = f"""greatest(-{_CLIP_LIMIT}, least({_CLIP_LIMIT}, ({_TRANSFORMED_VALUE} - centre) / scale))
    * if(feature = 'age', {_AGE_SCALE_FACTOR}, 1)"""


def extract_person_features(cdm: Tables, index_dates: DataFrame) -> DataFrame:
    """Return unscaled features as (person_id, feature, kind, value), given one `index_date` per person.

    Sex and each prior diagnosis family, ingredient and measurement have kind 'flag', and the past year's
    visits have kind 'count'. For these, a missing row means zero. Age and index year have kind 'trait', and
    the latest value per measurement and unit has kind 'result'. For these, a missing row means unknown.
    """
    index_dates = index_dates.select("person_id", "index_date")
    visits = select_events(cdm, VISIT).selectExpr(
        "'visit' AS kind", "person_id", "start_date"
    )
    prior_events = get_events_before_index(
        union_all([history(cdm), visits]), index_dates, days=None
    )
    prior_events = prior_events.where(
        f"kind <> 'visit' OR days_before <= {BASELINE_DAYS}"
    )
    summary = materialize(
        summarise_history(
            prior_events, ["person_id", "kind", "concept_id", "unit_concept_id"]
        ),
        "past",
    )

    diagnosis_features = (
        expand_to_ancestors(
            summary.where("kind = 'condition'"), cdm["concept_ancestor"]
        )
        .select("person_id", "family_id")
        .distinct()
        .selectExpr(
            "person_id",
            "'condition ' || family_id AS feature",
            "'flag' AS kind",
            "1D AS value",
        )
    )
    other_events = summary.where("kind <> 'condition'").selectExpr(
        "*", "concat_ws(' ', kind, concept_id, 'in unit ' || unit_concept_id) AS name"
    )
    other_features = other_events.selectExpr(
        "person_id",
        """stack(4,
            name, 'flag', if(kind = 'ingredient', 1D, NULL),
            'visits', 'count', if(kind = 'visit', double(records), NULL),
            name || ' was measured', 'flag', if(kind = 'measurement', 1D, NULL),
            name, 'result', latest_value) AS (feature, kind, value)""",
    )
    demographic_features = index_dates.join(
        get_demographics(cdm), "person_id"
    ).selectExpr(
        "person_id",
        f"""stack(3,
            'age', 'trait', double(year(index_date) - year_of_birth),
            'index year', 'trait', double(year(index_date)),
            'female', 'flag', if(gender_concept_id = {FEMALE}, 1D, NULL)) AS (feature, kind, value)""",
    )
    features = union_all([diagnosis_features, other_features, demographic_features])
    return materialize(features.where("abs(value) < double('infinity')"), "features")


def _fit_feature_scales(train_features: DataFrame) -> DataFrame:
    """Return (feature, centre, scale, slot) for every feature in the training set.

    Traits and results are centred on their median and scaled by their interquartile range. Both are exact
    percentiles of the values rounded to two decimals, which keeps the cardinality low.
    """
    rounded_value = (
        f"if({IS_ZERO_IMPUTED}, NULL, rint({_TRANSFORMED_VALUE} * 100) / 100)"
    )
    robust_stddev = f"(quartiles[2] - quartiles[0]) / {_IQR_PER_STDDEV}D"
    scales = (
        train_features.groupBy("feature")
        .agg(
            *exprs(f"percentile({rounded_value}, array(0.25, 0.5, 0.75)) AS quartiles")
        )
        .selectExpr(
            "feature",
            "coalesce(quartiles[1], 0) AS centre",
            f"if({robust_stddev} > 0, {robust_stddev}, 1) AS scale",
        )
    )
    return with_exprs(number_rows(scales, "slot", ["feature"]), slot="int(slot - 1)")


def _build_training_examples(
    train_features: DataFrame, labels: DataFrame, scales: DataFrame
) -> DataFrame:
    """Return one row per labelled person, with their feature indices and scaled values in `entries`."""
    sparse_entries = (
        lookup(train_features, scales, ["feature"], "inner")
        .groupBy("person_id")
        .agg(
            *exprs(
                f"sort_array(collect_list(struct(slot, {_SCALED_VALUE} AS value))) AS entries"
            )
        )
    )
    return (
        labels.join(sparse_entries, "person_id", "left")
        .sortWithinPartitions("person_id")
        .selectExpr("coalesce(entries, array()) AS entries", "label", "1L AS weight")
    )


@dataclass(frozen=True)
class RiskModel:
    """A fitted model. `terms` holds each feature's centre, scale and coefficient; missing features contribute 0."""

    terms: DataFrame

    @classmethod
    def fit(
        cls, features: DataFrame, labels: DataFrame, penalty: float = 50.0
    ) -> RiskModel:
        """Fit the model on all features, using only the people in `labels` (person_id, label).

        The default penalty corresponds to a prior that one feature shifts the log odds by about 0.14.
        """
        train_features = lookup(
            features, labels.select("person_id"), ["person_id"], "left_semi"
        )
        scales = _fit_feature_scales(train_features)
        num_features = scales.count()
        model = fit_logistic(
            with_sparse_features(
                _build_training_examples(train_features, labels, scales), num_features
            ),
            num_features,
            penalty,
        )

        spark = features.sparkSession
        weights = literal_table(
            spark,
            enumerate(model.coefficients),
            {"slot": "int", "coefficient": "double"},
        )
        intercept = literal_table(
            spark, [(_INTERCEPT, 0.0, 1.0, model.intercept)], _TERM_COLUMNS
        )
        return cls(
            materialize(
                intercept.unionByName(scales.join(weights, "slot").drop("slot")),
                "terms",
            )
        )

    def score(self, features: DataFrame, people: DataFrame) -> DataFrame:
        """Add `log_odds` and `risk` to `people`, which must have one row per `person_id`."""
        intercept_rows = people.selectExpr(
            "person_id", f"{literal(_INTERCEPT)} AS feature", "1D AS value"
        )
        terms = lookup(
            union_all([features, intercept_rows]), self.terms, ["feature"], "inner"
        )
        log_odds = terms.groupBy("person_id").agg(
            *exprs(f"sum(coefficient * {_SCALED_VALUE}) AS log_odds")
        )
        return people.join(log_odds, "person_id").selectExpr(
            "*", f"{sigmoid_sql('log_odds')} AS risk"
        )

    def save(self, folder: str) -> None:
        self.terms.write.parquet(f"{folder}/terms.parquet", mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        return cls(
            spark.read.schema(to_ddl(_TERM_COLUMNS)).parquet(f"{folder}/terms.parquet")
        )
