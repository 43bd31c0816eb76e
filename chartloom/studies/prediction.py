"""Predict the first diagnosis of a disease from the data available at an index date."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from urllib.parse import quote

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession

from chartloom.cohorts.stages import get_first_occurrences, find_matching_events
from chartloom.derived.periods import read_observation_periods
from chartloom.functions.literals import literal
from chartloom.operators.frames import literal_table
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import CONDITION
from chartloom.schemas.concepts import TYPE_2_DIABETES
from chartloom.sources.database import Tables
from chartloom.studies.risk_model import RiskModel, extract_person_features

log = logging.getLogger(__name__)

# Hold out a third of the population from training, so that the model is evaluated on unseen data.
_IS_HELD_OUT = "person_id % 3 = 0"


@dataclass(frozen=True)
class OnsetQuestion:
    """Prediction target: a first diagnosis of `roots` or their descendants from `index_date` through `horizon`."""

    roots: tuple[int, ...]
    index_date: date
    horizon: date
    prior_days: int = 365


DIABETES_IN_FIVE_YEARS = OnsetQuestion(
    (TYPE_2_DIABETES,), date(2018, 1, 1), date(2022, 12, 31)
)


def get_population_at_risk(cdm: Tables, question: OnsetQuestion) -> DataFrame:
    """Return (person_id, index_date, outcome) for undiagnosed people observed in one period from lookback to horizon."""
    index_date = literal(question.index_date)
    horizon = literal(question.horizon)
    lookback_start = literal(question.index_date - timedelta(days=question.prior_days))
    eligible_periods = read_observation_periods(cdm).where(
        f"start_date <= {lookback_start} AND end_date >= {horizon}"
    )
    onsets = get_first_occurrences(find_matching_events(cdm, CONDITION, question.roots))
    return (
        cdm["person"]
        .select("person_id")
        .distinct()
        .join(eligible_periods.select("person_id").distinct(), "person_id", "left_semi")
        .join(onsets, "person_id", "left")
        .where(f"start_date IS NULL OR start_date >= {index_date}")
        .selectExpr(
            "person_id",
            f"{index_date} AS index_date",
            f"coalesce(start_date <= {horizon}, false) AS outcome",
        )
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute discrimination and calibration of `risk` against `outcome`. AUC is None unless both classes occur."""
    metric_exprs = (
        "double(count(*)) AS persons",
        "avg(double(outcome)) AS outcome_share",
        "avg(risk) AS mean_risk",
    )
    metrics = predictions.selectExpr(*metric_exprs).first().asDict()
    metrics["area_under_roc"] = None
    if metrics["outcome_share"] not in (None, 0, 1):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        metrics["area_under_roc"] = evaluator.evaluate(
            predictions.selectExpr("risk", "double(outcome) AS label")
        )
    return metrics


def _save_metrics(
    spark: SparkSession, metrics: dict[str, float | None], folder: str
) -> None:
    metrics_df = literal_table(
        spark, [metrics.values()], dict.fromkeys(metrics, "double")
    )
    metrics_df.write.json(folder, mode="overwrite", ignoreNullFields=False)


def train(cdm: Tables, question: OnsetQuestion, model_folder: str) -> DataFrame:
    """Fit a model, save it with its held-out metrics, and return (person_id, outcome, held_out, risk)."""
    at_risk = get_population_at_risk(cdm, question)
    population = materialize(
        at_risk.selectExpr("*", f"{_IS_HELD_OUT} AS held_out"), "people"
    )
    features = extract_person_features(cdm, population)
    model = RiskModel.fit(
        features,
        population.where("NOT held_out").selectExpr("person_id", "outcome AS label"),
    )
    model.save(model_folder)

    predictions = materialize(
        model.score(features, population).select(
            "person_id", "outcome", "held_out", "risk"
        ),
        "scored",
    )
    metrics = evaluate_predictions(predictions.where("held_out"))
    log.info("held-out quality of the model in %s: %s", model_folder, metrics)
    _save_metrics(predictions.sparkSession, metrics, f"{model_folder}/held_out_quality")
    return predictions


def apply_model(
    cdm: Tables, question: OnsetQuestion, model: RiskModel, held_out_only: bool = False
) -> DataFrame:
    """Score a site's at-risk population without refitting, and return (person_id, outcome, risk).

    Set `held_out_only` at the training site, where only the held-out set gives an unbiased evaluation.
    """
    at_risk = get_population_at_risk(cdm, question)
    population = materialize(
        at_risk.where(_IS_HELD_OUT) if held_out_only else at_risk, "people"
    )
    return model.score(extract_person_features(cdm, population), population).select(
        "person_id", "outcome", "risk"
    )


def validate(
    cdm: Tables,
    question: OnsetQuestion,
    model_folder: str,
    site: str,
    results: str,
    at_home: bool = False,
) -> DataFrame:
    """Score a site's population with a saved model and write its metrics to `<results>/validation/site=<site>`.

    The report holds only aggregates from `evaluate_predictions`, so it can be shared. The returned rows must
    stay on site: (site, person_id, outcome, risk) with the site's `auc`, `observed_share` and `mean_risk`.
    """
    spark = cdm["person"].sparkSession
    predictions = materialize(
        apply_model(cdm, question, RiskModel.load(spark, model_folder), at_home),
        "risks",
    )
    metrics = evaluate_predictions(predictions)
    _save_metrics(spark, metrics, f"{results}/validation/site={quote(site, safe='')}")
    metric_aliases = {
        "area_under_roc": "auc",
        "outcome_share": "observed_share",
        "mean_risk": "mean_risk",
    }
    metric_exprs = (
        f"double({literal(metrics[metric])}) AS {alias}"
        for metric, alias in metric_aliases.items()
    )
    return predictions.selectExpr(f"{literal(site)} AS site", "*", *metric_exprs)
