"""Generate cohorts into a results database, one partition per cohort.

Generating a cohort overwrites only its own partition of each table, even when the result is empty.
Other cohorts are unaffected and reruns never create duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from chartloom.cohorts import generate, inclusion
from chartloom.cohorts.definitions import Cohort
from chartloom.functions.literals import to_ddl, is_in
from chartloom.operators.frames import conform_to_schema, with_exprs
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.filesystem import Location, create_overwrite_writer
from chartloom.runtime.scratch import materialize
from chartloom.sources.database import DECLARED_COLUMNS, Database, Tables


def _cohort_partition_path(results: Database, table: str, cohort_id: int) -> str:
    return f"{results.path(table)}/cohort_definition_id={cohort_id}"


def read_results(
    results: Database, table: str, cohort_id: int | None = None
) -> DataFrame:
    """Read the `cohort` table or a statistics table, optionally for a single cohort."""
    path = (
        results.path(table)
        if cohort_id is None
        else _cohort_partition_path(results, table, cohort_id)
    )
    return results.spark.read.schema(to_ddl(DECLARED_COLUMNS[table])).parquet(
        path, recursiveFileLookup=True
    )


def replace_results(
    results: Database, table: str, cohort_id: int, rows: DataFrame
) -> DataFrame:
    """Overwrite one cohort's partition of a table and return the written rows."""
    rows = conform_to_schema(
        with_exprs(rows, cohort_definition_id=str(cohort_id)), DECLARED_COLUMNS[table]
    )
    create_overwrite_writer(rows).parquet(
        _cohort_partition_path(results, table, cohort_id)
    )
    results.refresh(table)
    return read_results(results, table, cohort_id)


def write_attrition(results: Database, cohort: Cohort, entry_events: DataFrame) -> None:
    """Overwrite a cohort's partitions of the three statistics tables, using the output of `find_entry_events`."""
    write = partial(replace_results, results, cohort_id=cohort.cohort_id)
    mask_counts = write(
        "cohort_inclusion_result",
        rows=inclusion.count_masks(inclusion.rank_entry_events(entry_events)),
    )
    run_concurrently(
        results.spark,
        [
            lambda: write(
                "cohort_inclusion_stats",
                rows=inclusion.compute_rule_statistics(mask_counts, len(cohort.rules)),
            ),
            lambda: write(
                "cohort_summary_stats",
                rows=inclusion.summarise_attrition(mask_counts, len(cohort.rules)),
            ),
        ],
    )


def _require_cohort_partitions(results: Database, cohort_ids: Sequence[int]) -> None:
    """Raise if these cohorts have rows outside a cohort partition, where they could not be overwritten."""
    if "cohort" in results:
        is_unpartitioned = "NOT contains(_metadata.file_path, '/cohort_definition_id=')"
        existing_df = read_results(results, "cohort").where(
            is_in("cohort_definition_id", cohort_ids)
        )
        if not existing_df.where(is_unpartitioned).isEmpty():
            raise ValueError(
                f"{results.path('cohort')} is not split by cohort; write the results elsewhere"
            )


def write_cohorts(
    cdm: Tables, results: Database, cohorts: Sequence[Cohort]
) -> DataFrame:
    """Generate the cohorts, with attrition for those that have or had inclusion rules, and return their sizes."""

    def write_cohort(cohort: Cohort) -> None:
        entry_events = generate.find_entry_events(cdm, cohort)
        stats_path = _cohort_partition_path(
            results, "cohort_inclusion_result", cohort.cohort_id
        )
        if cohort.rules or Location(results.spark, stats_path).exists():
            entry_events = materialize(entry_events, "entries")
            write_attrition(results, cohort, entry_events)
        replace_results(
            results,
            "cohort",
            cohort.cohort_id,
            generate.build_cohort_table(entry_events, cohort),
        )

    cohort_ids = [cohort.cohort_id for cohort in cohorts]
    _require_cohort_partitions(results, cohort_ids)
    run_concurrently(
        results.spark, (partial(write_cohort, cohort) for cohort in cohorts)
    )
    return generate.summarise_cohorts(read_results(results, "cohort"), cohort_ids)
