"""Run the data quality dashboard on a CDM and save the results."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.frames import with_exprs
from chartloom.quality import dashboard, plausibility
from chartloom.quality.catalogue import CheckCatalogue
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import CORE_EVENT_TABLES, EVENT_TABLES
from chartloom.sources.database import Tables


def save_results(results_df: DataFrame, folder: str) -> None:
    """Save check results as JSON and CSV, and their summary as JSON, separately from the checked tables."""
    run_concurrently(
        results_df.sparkSession,
        [
            lambda: results_df.write.json(
                f"{folder}/results_json", mode="overwrite", ignoreNullFields=False
            ),
            lambda: results_df.write.csv(
                f"{folder}/results_csv", mode="overwrite", header=True, escape='"'
            ),
            lambda: dashboard.summarise_results(results_df).write.json(
                f"{folder}/summary_json", mode="overwrite"
            ),
        ],
    )


def run_dashboard(
    spark: SparkSession,
    cdm: Tables,
    results_folder: str,
    today: date,
    overrides: Sequence[dashboard.ThresholdOverride] = (),
    excluded: Collection[str] = (),
) -> DataFrame:
    """Run the dashboard checks on the core event tables and any others in `cdm`, and save the results."""
    event_tables = [
        table
        for table in EVENT_TABLES
        if table in CORE_EVENT_TABLES or table.name in cdm
    ]
    checks = dashboard.dashboard_checks(today, overrides, event_tables)
    enabled_checks = [
        check
        for check in checks
        if not any(test.table in excluded for test in check.tests)
    ]
    results_df = dashboard.evaluate(spark, cdm, enabled_checks, overrides)
    save_results(results_df, results_folder)
    return results_df


def run_catalogue(
    spark: SparkSession,
    cdm: Tables,
    results_folder: str,
    today: date,
    overrides: Sequence[dashboard.ThresholdOverride] = (),
    excluded: Collection[str] = (),
    rules: DataFrame | None = None,
) -> DataFrame:
    """Like `run_dashboard`, but run the full catalogue of table-, field- and concept-level checks."""
    results_df = materialize(
        CheckCatalogue(cdm, today, overrides, excluded, rules).run(spark), "catalogue"
    )
    save_results(results_df, results_folder)
    return results_df


def run_plausibility(cdm: Tables, rules: DataFrame, results_folder: str) -> DataFrame:
    """Run all checks defined in a table of plausibility rules and save the results."""
    counts_df = with_exprs(
        plausibility.evaluate_plausibility_rules(cdm, rules), category="string(NULL)"
    )
    evaluated_df = dashboard.with_verdicts(counts_df, plausibility.KINDS)
    results_df = evaluated_df.select(
        *plausibility.CHECK_KEY, *dashboard.VERDICT_COLUMNS
    )
    save_results(results_df, results_folder)
    return results_df
