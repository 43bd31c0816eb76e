"""Outcome rates: cohort incidence, survival curves and hospital readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.functions.ratios import DAYS_PER_YEAR
from chartloom.operators.frames import exprs
from chartloom.operators.intervals import count_events_in_window
from chartloom.schemas.concepts import INPATIENT_VISIT


def compute_time_at_risk(members: DataFrame, first_outcomes: DataFrame) -> DataFrame:
    """Return the cohort members at risk of the outcome, with their `days` at risk and an `is_case` flag.

    `first_outcomes` holds each person's earliest outcome as `start_date`. Members with an outcome on or
    before cohort entry are excluded; the rest are at risk until the outcome or cohort exit, whichever is first.
    """
    outcomes = first_outcomes.selectExpr(
        "person_id AS subject_id", "start_date AS outcome_date"
    )
    return (
        members.join(outcomes, "subject_id", "left")
        .where("outcome_date IS NULL OR outcome_date > cohort_start_date")
        .selectExpr(
            *members.columns,
            "datediff(least(outcome_date, cohort_end_date), cohort_start_date) AS days",
            "coalesce(outcome_date <= cohort_end_date, false) AS is_case",
        )
    )


def compute_incidence_by_entry_year(at_risk: DataFrame) -> DataFrame:
    """Compute new cases per 1,000 person-years by cohort and entry year, from `compute_time_at_risk` output."""
    return (
        at_risk.groupBy(
            *exprs("cohort_definition_id", "year(cohort_start_date) AS entry_year")
        )
        .agg(
            *exprs(
                "count(*) AS persons_at_risk",
                "count_if(is_case) AS cases",
                "sum(days) AS days_at_risk",
            )
        )
        .selectExpr(
            "*",
            f"try_divide({1000 * DAYS_PER_YEAR}D * cases, days_at_risk) AS rate_per_1000_years",
        )
    )


def compute_survival_curves(at_risk: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate per cohort, for each day with an event or censoring.

    Members are pre-aggregated by follow-up length, so the cumulative product runs over days, not people.
    """
    ascending_window = "OVER (PARTITION BY cohort_definition_id ORDER BY days)"
    descending_window = "OVER (PARTITION BY cohort_definition_id ORDER BY days DESC)"
    survival_expr = (
        f"if(cases = at_risk, 0D, exp(sum(log1p(-cases / at_risk)) {ascending_window}))"
    )
    return (
        at_risk.groupBy("cohort_definition_id", "days")
        .agg(*exprs("count_if(is_case) AS cases", "count_if(NOT is_case) AS censored"))
        .selectExpr("*", f"sum(cases + censored) {descending_window} AS at_risk")
        .selectExpr(
            "cohort_definition_id",
            "days",
            "at_risk",
            "cases",
            "censored",
            f"{survival_expr} AS survival",
        )
    )


def compute_readmissions_by_provider(
    visits: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute length of stay and readmission rate per care site and provider, reporting null IDs as 0.

    A stay counts as readmitted if the person is admitted again, at any site, 1 to `within_days` days after discharge.
    """
    stays = visits.where(
        f"visit_concept_id = {INPATIENT_VISIT} AND visit_end_date >= visit_start_date"
    )
    discharges = stays.groupBy(
        *exprs(
            "coalesce(care_site_id, 0) AS care_site_id",
            "coalesce(provider_id, 0) AS provider_id",
            "person_id",
            "visit_end_date AS day",
        )
    ).agg(
        *exprs(
            "count(*) AS stays",
            "sum(datediff(visit_end_date, visit_start_date)) AS stay_days",
        )
    )
    discharge_dates, admission_dates = (
        stays.selectExpr("person_id", f"visit_{boundary}_date AS day")
        for boundary in ("end", "start")
    )
    return (
        discharges.join(
            count_events_in_window(
                discharge_dates, admission_dates, ["person_id"], 1, within_days
            ),
            ["person_id", "day"],
        )
        .groupBy("care_site_id", "provider_id")
        .agg(
            *exprs(
                "sum(stays) AS stays",
                "count(DISTINCT person_id) AS persons",
                "sum(if(nearby > 0, stays, 0)) AS readmitted",
                "sum(stay_days) AS stay_days",
            )
        )
        .selectExpr(
            "*",
            "readmitted / stays AS readmission_rate",
            "stay_days / stays AS mean_stay_days",
        )
        .drop("stay_days")
    )
