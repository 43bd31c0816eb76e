"""Predefined queries that generate the study cohorts from a folder of tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chartloom.cohorts import generate, inclusion, stages
from chartloom.cohorts.definitions import (
    HYPERTENSION_ADULTS,
    NEW_DRUG_USERS,
    SCREENED_HYPERTENSION,
    STUDY_COHORTS,
    TYPE2_DIABETES,
)
from chartloom.conversion.run import Conversion
from chartloom.operators.frames import union_all
from chartloom.operators.intervals import collapse_intervals
from chartloom.schemas.fhir import CLINICAL_TYPES
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries


def cohort_hypertension_adults(spark: SparkSession, folder: str) -> DataFrame:
    """Return adults indexed on their first hypertension diagnosis with a year of prior observation."""
    return generate.generate_cohorts(Database(spark, folder), HYPERTENSION_ADULTS)


def cohort_type2_diabetes(spark: SparkSession, folder: str) -> DataFrame:
    """Return persons of any age indexed on their first type 2 diabetes diagnosis with a year of prior observation."""
    return generate.generate_cohorts(Database(spark, folder), TYPE2_DIABETES)


def cohort_new_drug_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return persons with a year of observation before their first-ever exposure to the study drug."""
    return generate.generate_cohorts(Database(spark, folder), NEW_DRUG_USERS)


def cohort_index_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hypertension cohort using a common shortcut: select the earliest diagnosis, then filter."""
    return generate.generate_index_first_cohort(
        Database(spark, folder), HYPERTENSION_ADULTS
    )


def cohort_order_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hypertension cohort membership when filtering before versus after selecting the first diagnosis."""
    return generate.compare_criteria_order(Database(spark, folder), HYPERTENSION_ADULTS)


def cohort_from_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the adult hypertension cohort directly from raw deliveries, without writing a CDM first."""
    conversion = Conversion.of(
        Deliveries.open(spark, folder), Database(spark, folder), CLINICAL_TYPES
    )
    cdm = conversion.study_preview()
    patients = cdm["person"].selectExpr(
        "person_id AS subject_id", "person_source_value"
    )
    members = generate.generate_cohorts(cdm, HYPERTENSION_ADULTS).drop(
        "cohort_definition_id"
    )
    return patients.join(members, "subject_id")


def cohort_collapsed_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Generate cohorts that allow re-entry on every event, merging spans with maximum gaps of 0 and 30 days."""
    cdm = Database(spark, folder)
    recurring_cohorts = (
        replace(
            cohort,
            first_ever_only=False,
            min_age=None,
            enters_once=False,
            ends_with_event=True,
        )
        for cohort in STUDY_COHORTS
    )
    spans = union_all(
        generate.build_included_spans(
            generate.find_entry_events(cdm, cohort), cohort
        ).selectExpr(
            "*",
            f"{cohort.cohort_id} AS codeset_id",
            "explode(array(0, 30)) AS pad_days",
        )
        for cohort in recurring_cohorts
    )
    merged_spans = collapse_intervals(
        spans, ["codeset_id", "pad_days", "person_id"], "pad_days"
    )
    return merged_spans.selectExpr(
        "codeset_id", "pad_days", *generate.SPAN_COLUMNS, "events"
    )


def _rank_screened_entries(spark: SparkSession, folder: str) -> DataFrame:
    return inclusion.rank_entry_events(
        generate.find_entry_events(Database(spark, folder), SCREENED_HYPERTENSION)
    )


def inclusion_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hypertension entry event with its rule bitmask: adult, no prior diabetes, recent measurement."""
    return inclusion.explode_entry_events(_rank_screened_entries(spark, folder))


def cohort_with_inclusion_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return persons indexed on their earliest hypertension entry event that satisfies all three inclusion rules."""
    spans = generate.build_included_spans(
        _rank_screened_entries(spark, folder), SCREENED_HYPERTENSION
    )
    subject_column, *date_columns = generate.SPAN_COLUMNS
    first_entries = stages.get_first_entries(spans, "first_event_id")
    return first_entries.selectExpr(
        subject_column, "first_event_id AS event_id", *date_columns
    )


def cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count subjects by overlap and entry order for each pair of study cohorts."""
    cohort_df = generate.generate_cohorts(Database(spark, folder), *STUDY_COHORTS)
    return generate.compute_cohort_overlaps(
        cohort_df, [cohort.cohort_id for cohort in STUDY_COHORTS]
    )
