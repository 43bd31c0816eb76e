"""Data quality queries over a directory of CDM tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartloom.derived import eras
from chartloom.operators.frames import exprs
from chartloom.quality import (
    anomalies,
    builtin,
    catalogue,
    dashboard,
    offenders,
    tracing,
)
from chartloom.quality.checks import PLAUSIBILITY, Check, measure
from chartloom.quality.common import REPORT_DATE, out_of_bounds_test, date_fields
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import CORE_EVENT_TABLES
from chartloom.sources.database import Database


def check_persons(
    spark: SparkSession, folder: str, today: date = REPORT_DATE
) -> DataFrame:
    """Count violations of the built-in checks on person ID, gender and date of birth."""
    return builtin.violations(
        spark, Database(spark, folder), builtin.person_checks(today)
    )


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with orphaned person or visit foreign keys, and persons without an observation period."""
    return builtin.violations(
        spark, Database(spark, folder), builtin.referential_integrity_checks()
    )


def check_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows whose concept is non-standard or in the wrong domain for the table."""
    cdm = Database(spark, folder)
    return builtin.violations(spark, cdm, builtin.concept_checks(cdm))


def check_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Count dates that are out of order, before birth or outside an observation period."""
    return builtin.violations(spark, Database(spark, folder), builtin.date_checks())


def violating_rows(
    spark: SparkSession, folder: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return every row that violates a built-in person, reference, concept or date check, with its description."""
    cdm = Database(spark, folder)
    checks = (
        builtin.person_checks(today)
        + builtin.referential_integrity_checks()
        + builtin.concept_checks(cdm)
    )
    return offenders.find_violating_rows(spark, cdm, checks + builtin.date_checks())


def check_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Derive drug and condition eras, then count their violations of the built-in checks."""
    cdm = Database(spark, folder)
    drug_eras_df = eras.compute_drug_eras(cdm["drug_exposure"], cdm).selectExpr(
        *eras.DRUG_ERA_COLUMNS
    )
    condition_eras_df = eras.compute_condition_eras(
        cdm["condition_occurrence"]
    ).selectExpr(*eras.CONDITION_ERA_COLUMNS)
    tables = {"person": cdm["person"], "concept": cdm["concept"]}
    tables["drug_era"], tables["condition_era"] = run_concurrently(
        spark,
        [
            lambda: materialize(drug_eras_df, "drug-eras"),
            lambda: materialize(condition_eras_df, "condition-eras"),
        ],
    )
    return builtin.violations(spark, tables, builtin.era_checks())


def date_bounds(
    spark: SparkSession, folder: str, today: date = REPORT_DATE
) -> DataFrame:
    """Count each date field's values before the default floor, before the lifetime floor and after tomorrow."""
    min_date, max_date = dashboard.plausible_date_range(today)
    bounds = {
        "below_1950": ("<", min_date),
        "below_1850": ("<", dashboard.LIFETIME_DATE_FLOOR),
        "above_ceiling": (">", max_date),
    }
    checks = [
        Check(
            name, PLAUSIBILITY, (out_of_bounds_test(*field, *bound),), ".".join(field)
        )
        for field in date_fields(CORE_EVENT_TABLES)
        for name, bound in bounds.items()
    ]
    pivot_exprs = (
        f"max(violating) FILTER (WHERE check_name = '{name}') AS {name}"
        for name in bounds
    )
    return (
        measure(spark, Database(spark, folder), checks)
        .groupBy("field", "total")
        .agg(*exprs(*pivot_exprs))
    )


def completeness_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of persons missing from each table and of unmapped rows (concept 0) in each field."""
    counts_df = measure(
        spark, Database(spark, folder), list(dashboard.completeness_checks())
    )
    return dashboard.with_verdicts(counts_df).select(
        "check_name", "field", "violating", "total", "pct"
    )


def events_before_birth(spark: SparkSession, folder: str) -> DataFrame:
    """Return every event dated before the person's birth."""
    return tracing.find_events_before_birth(Database(spark, folder))


def repeated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate events recorded under different IDs, which inflate downstream counts."""
    return anomalies.find_duplicate_events(Database(spark, folder))


def facts_in_foreign_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that reference a visit belonging to a different person."""
    return anomalies.find_visit_person_mismatches(Database(spark, folder))


def unmapped_source_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmapped source values (concept 0), with the number of records and persons each affects."""
    return anomalies.find_unmapped_source_values(Database(spark, folder))


def quality_check_catalogue(
    spark: SparkSession, folder: str, today: date = REPORT_DATE
) -> DataFrame:
    """Run the conformance, completeness and plausibility checks for every table, field and concept in use."""
    cdm = Database(spark, folder, as_stored=True)
    rules = cdm["plausibility_rules"] if "plausibility_rules" in cdm else None
    return catalogue.CheckCatalogue(
        cdm, today, [dashboard.LIFETIME_RECORDS_OVERRIDE], rules=rules
    ).run(spark)
