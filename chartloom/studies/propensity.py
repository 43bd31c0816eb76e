"""Estimate the probability that a newly diagnosed person starts a drug, from a small fixed set of covariates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.cohorts.stages import get_first_occurrences, find_matching_events
from chartloom.derived.events import select_events
from chartloom.functions.literals import literal
from chartloom.operators.frames import exprs
from chartloom.operators.regression import fit_logistic, sigmoid_sql
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import CONDITION, DRUG, VISIT, EventTable
from chartloom.schemas.concepts import FEMALE, TYPE_2_DIABETES
from chartloom.sources.database import Tables
from chartloom.studies.covariates import (
    COHORT_ANCHOR_COLUMNS,
    get_events_before_index,
    get_demographics,
)

_COVARIATE_EXPRS = (
    "age / 10D",
    "double(female)",
    "double(prior_diabetes)",
    "log1p(prior_visits)",
)


def _get_first_event_date(
    cdm: Tables, table: EventTable, roots: Sequence[int], alias: str
) -> DataFrame:
    first_events = get_first_occurrences(find_matching_events(cdm, table, roots))
    return first_events.selectExpr("person_id", f"start_date AS {alias}")


def treatment_choices(
    cdm: Tables, members: DataFrame, drug_roots: Sequence[int], grace_days: int = 90
) -> DataFrame:
    """Return members unexposed before entry, with covariates and whether they start the drug within `grace_days`."""
    anchors = materialize(members.selectExpr(*COHORT_ANCHOR_COLUMNS), "members")
    visit_counts = (
        get_events_before_index(select_events(cdm, VISIT), anchors)
        .groupBy("person_id")
        .count()
    )
    return (
        anchors.join(get_demographics(cdm), "person_id")
        .join(
            _get_first_event_date(cdm, DRUG, drug_roots, "first_dose"),
            "person_id",
            "left",
        )
        .join(
            _get_first_event_date(cdm, CONDITION, [TYPE_2_DIABETES], "first_diabetes"),
            "person_id",
            "left",
        )
        .join(visit_counts, "person_id", "left")
        .where("first_dose IS NULL OR first_dose >= index_date")
        .selectExpr(
            "person_id AS subject_id",
            f"coalesce(datediff(first_dose, index_date) <= {int(grace_days)}, false) AS treated",
            "year(index_date) - year_of_birth AS age",
            f"gender_concept_id <=> {FEMALE} AS female",
            "coalesce(first_diabetes < index_date, false) AS prior_diabetes",
            "coalesce(count, 0) AS prior_visits",
        )
    )


def add_propensity_scores(population: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge logistic regression on all rows from `treatment_choices` and add its prediction as `score`.

    Rows with identical covariates and label are aggregated into one weighted row, which keeps the fit cheap.
    """
    population = materialize(population, "choices")
    examples = population.selectExpr(
        f"array({', '.join(_COVARIATE_EXPRS)}) AS features", "treated AS label"
    )
    weighted_examples = examples.groupBy("features", "label").agg(
        *exprs("count(*) AS weight")
    )
    model = fit_logistic(
        weighted_examples, len(_COVARIATE_EXPRS), penalty, tolerance=1e-12
    )
    log_odds = literal(model.intercept)
    for coefficient, term in zip(model.coefficients, _COVARIATE_EXPRS, strict=True):
        log_odds += f" + {literal(coefficient)} * ({term})"
    return population.selectExpr("*", f"{sigmoid_sql(log_odds)} AS score")
