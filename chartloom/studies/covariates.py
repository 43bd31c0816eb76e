"""Baseline covariates from records before an index date. Records on or after that date are always excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.derived.eras import expand_to_ingredients, map_drugs_to_ingredients
from chartloom.derived.events import select_events
from chartloom.operators.frames import exprs, union_all
from chartloom.operators.joins import lookup
from chartloom.schemas.cdm import CONDITION, MEASUREMENT
from chartloom.sources.database import Tables

BASELINE_DAYS = 365

# True for feature kinds where a missing row means zero rather than unknown.
IS_ZERO_IMPUTED = "kind IN ('flag', 'count')"

# Projects a cohort row to an anchor: a person and the index date for the lookback window.
COHORT_ANCHOR_COLUMNS = ("subject_id AS person_id", "cohort_start_date AS index_date")


def get_demographics(cdm: Tables) -> DataFrame:
    """Return deduplicated (person_id, year_of_birth, gender_concept_id) rows from the person table."""
    return (
        cdm["person"]
        .select("person_id", "year_of_birth", "gender_concept_id")
        .distinct()
    )


def history(cdm: Tables) -> DataFrame:
    """Return mapped conditions, ingredients and measurements as (kind, person_id, concept_id, start_date, ...)."""
    conditions = select_events(cdm, CONDITION, "'condition' AS kind")
    measurements = select_events(
        cdm, MEASUREMENT, "'measurement' AS kind", "value_as_number", "unit_concept_id"
    )
    exposures = expand_to_ingredients(
        cdm["drug_exposure"], map_drugs_to_ingredients(cdm)
    )
    return union_all(
        [
            conditions.where("concept_id <> 0"),
            measurements.where("concept_id <> 0"),
            exposures.selectExpr(
                "'ingredient' AS kind", "person_id", "concept_id", "start_date"
            ),
        ]
    )


def get_events_before_index(
    events: DataFrame, anchors: DataFrame, days: int | None = BASELINE_DAYS
) -> DataFrame:
    """Return events that start 1 to `days` days before a person's `index_date`, adding a `days_before` column.

    `anchors` must have at most a few rows per person. With `days=None`, the lookback window is unbounded.
    """
    return (
        lookup(events, anchors, ["person_id"], "inner")
        .selectExpr("*", "datediff(index_date, start_date) AS days_before")
        .where(
            "days_before >= 1"
            if days is None
            else f"days_before BETWEEN 1 AND {int(days)}"
        )
    )


def summarise_history(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the record count, days since the last record and latest numeric value per key."""
    agg_exprs = exprs(
        "count(*) AS records",
        "min(days_before) AS days_since_last",
        """max_by(value_as_number, struct(start_date, row_id))
            FILTER (WHERE value_as_number IS NOT NULL) AS latest_value""",
    )
    return events.groupBy(*keys).agg(*agg_exprs)


def build_baseline_covariates(cdm: Tables, cohort: DataFrame) -> DataFrame:
    """Return one row per cohort member and concept recorded in the year before cohort entry."""
    anchors = cohort.selectExpr("cohort_definition_id", *COHORT_ANCHOR_COLUMNS)
    baseline_events = get_events_before_index(history(cdm), anchors).withColumnRenamed(
        "person_id", "subject_id"
    )
    return summarise_history(
        baseline_events, ["cohort_definition_id", "subject_id", "kind", "concept_id"]
    )


def build_baseline_features(cdm: Tables, population: DataFrame) -> DataFrame:
    """Build long-format features as (person_id, feature, kind, value).

    `population` must have `index_date` plus `age`, `female` and `prior_visits`, which become features. Each
    concept recorded in the baseline year adds a 'flag', and the latest value of each measurement adds a
    'result'. A missing measurement produces no row rather than a zero.
    """
    baseline_events = get_events_before_index(
        history(cdm), population.select("person_id", "index_date")
    )
    concept_features = summarise_history(
        baseline_events, ["person_id", "kind", "concept_id"]
    ).selectExpr(
        "person_id",
        """stack(2,
            concat(kind, ' ', concept_id, if(kind = 'measurement', ' was measured', '')), 'flag', 1D,
            concat(kind, ' ', concept_id), 'result', latest_value) AS (feature, kind, value)""",
    )
    person_features = population.selectExpr(
        "person_id",
        """stack(3,
            'age', 'trait', double(age),
            'female', 'flag', double(female),
            'prior visits', 'count', double(prior_visits)) AS (feature, kind, value)""",
    )
    return concept_features.union(person_features).where(
        "abs(value) < double('infinity')"
    )
