"""Exact distributions for profiling a database before running any study on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.derived.events import union_events
from chartloom.operators.frames import exprs, union_all
from chartloom.operators.joins import lookup
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import EVENT_TABLES
from chartloom.sources.database import Tables
from chartloom.studies.covariates import get_demographics

PERCENTILES = (10, 25, 50, 75, 90)

_GROUP_KEYS = ("analysis", "cdm_table", "concept_id", "stratum")


def summarise_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n`, `total`, min, max and `PERCENTILES` of the integer `value` column, grouped by `keys`.

    Percentile K is the value at rank ceil(K * n / 100). Rows are pre-aggregated by value, so the size of a
    window partition depends on its number of distinct values, not its row count.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    percentile_exprs = (
        f"min(value) FILTER (WHERE 100 * so_far >= {k} * in_all) AS p{k}"
        for k in PERCENTILES
    )
    sum_exprs = ("sum(count) AS n", "sum(count * value) AS total")
    return (
        df.groupBy(*keys, "value")
        .count()
        .selectExpr(
            "*", f"sum(count) OVER ({partition_clause} ORDER BY value) AS so_far"
        )
        .selectExpr("*", f"sum(count) OVER ({partition_clause}) AS in_all")
        .groupBy(*keys)
        .agg(
            *exprs(
                *sum_exprs,
                "min(value) AS min_value",
                *percentile_exprs,
                "max(value) AS max_value",
            )
        )
    )


def _select_analysis_values(
    analysis_name: str,
    df: DataFrame,
    value: str,
    stratum: str = "0",
    concept: str = "concept_id",
) -> DataFrame:
    column_exprs = {"concept_id": concept, "stratum": stratum, "value": value}
    cast_exprs = (
        f"bigint({expr}) AS {column}" for column, expr in column_exprs.items()
    )
    return df.selectExpr(
        f"'{analysis_name}' AS analysis", "cdm_table", *cast_exprs
    ).where("value IS NOT NULL")


def compute_distributions(cdm: Tables) -> DataFrame:
    """Run `summarise_values` per analysis, event table, concept and stratum on the event tables in `cdm`.

    - 'monthly_records': records per person per month, stratified by month (YYYYMM).
    - 'age_at_first': age in calendar years at a person's first record, stratified by gender.
    - 'duration_days': days from start to end, for records with an end date.
    - 'concepts_per_person': distinct concepts per person in the table, reported under concept 0.

    The input is deliberately not cleaned: the profile should expose unmapped rows, duplicates and negative ages.
    """
    events = union_events(cdm, [table for table in EVENT_TABLES if table.name in cdm])
    person_concept_keys = ("cdm_table", "concept_id", "person_id")
    month_expr = "year(start_date) * 100 + month(start_date) AS month"
    monthly_counts = materialize(
        events.groupBy(*exprs(*person_concept_keys, month_expr)).count(),
        "monthly-records",
    )
    first_years = materialize(
        monthly_counts.groupBy(*person_concept_keys).agg(
            *exprs("min(month) div 100 AS first_year")
        ),
        "firsts",
    )
    concept_counts = first_years.groupBy("cdm_table", "person_id").count()
    with_demographics = lookup(
        first_years, get_demographics(cdm), ["person_id"], "inner"
    )
    analysis_dfs = [
        _select_analysis_values(
            "monthly_records", monthly_counts, "count", stratum="month"
        ),
        _select_analysis_values(
            "age_at_first",
            with_demographics,
            "first_year - year_of_birth",
            stratum="gender_concept_id",
        ),
        _select_analysis_values(
            "duration_days", events, "datediff(end_date, start_date)"
        ),
        _select_analysis_values(
            "concepts_per_person", concept_counts, "count", concept="0"
        ),
    ]
    return summarise_values(union_all(analysis_dfs), _GROUP_KEYS)
