"""Threshold-based checks, which fail only when the percentage of violating rows exceeds a tolerance.

Check names follow OMOP community conventions so that results are comparable across sites.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from chartloom.functions.literals import literal, translate
from chartloom.functions.ratios import percent
from chartloom.operators.frames import exprs, union_all, with_exprs
from chartloom.quality import common
from chartloom.quality.checks import (
    COMPLETENESS,
    PLAUSIBILITY,
    Check,
    CoverageTest,
    Test,
    build_check_labels,
    measure,
)
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import CORE_EVENT_TABLES, EventTable
from chartloom.sources.database import Tables

log = logging.getLogger(__name__)

# Check name -> (category, maximum allowed percentage of violating rows).
CHECK_KINDS = {
    "plausibleValueLow": (PLAUSIBILITY, 1),
    "plausibleValueHigh": (PLAUSIBILITY, 1),
    "plausibleAfterBirth": (PLAUSIBILITY, 1),
    "measurePersonCompleteness": (COMPLETENESS, 95),
    "standardConceptRecordCompleteness": (COMPLETENESS, 5),
}

VERDICT_COLUMNS = (
    "category",
    "violating",
    "total",
    "pct",
    "tolerance_pct",
    "failed",
    "note",
    "error",
)

DEFAULT_DATE_FLOOR = date(1950, 1, 1)
LIFETIME_DATE_FLOOR = date(1850, 1, 1)

_CHECK_EXCEPTIONS = (PySparkException, Py4JJavaError, KeyError)


@dataclass(frozen=True)
class ThresholdOverride:
    """Overrides a check's tolerance or bound for one field, or for all fields if `field` is omitted.

    `reason` is required so that a deliberate threshold change can be distinguished from an ignored failure.
    """

    check_name: str
    reason: str
    field: str | None = None
    tolerance_pct: int | None = None
    bound: date | int | None = None

    def matches(self) -> str:
        """Return a SQL predicate for the result rows that this override applies to.

        Without `field`, a date bound matches only date fields and a numeric bound only non-date fields.
        """
        conditions = [f"check_name = {literal(self.check_name)}"]
        if self.field is not None:
            conditions.append(f"field = {literal(self.field)}")
        elif self.bound is not None:
            conditions.append(
                f"endswith(field, '_date') = {isinstance(self.bound, date)}"
            )
        return " AND ".join(conditions)


LIFETIME_RECORDS_OVERRIDE = ThresholdOverride(
    "plausibleValueLow",
    "The records cover whole lifetimes, so clinical dates before 1950 are real.",
    bound=LIFETIME_DATE_FLOOR,
)


def read_overrides(spark: SparkSession, path: str) -> list[ThresholdOverride]:
    """Read a CSV file whose columns are a subset of the `ThresholdOverride` fields. Later rows take precedence."""
    overrides = []
    for row in spark.read.csv(
        str(path), header=True, escape='"', mode="FAILFAST"
    ).collect():
        values = {name: text for name, text in row.asDict().items() if text}
        if not {"check_name", "reason"} <= values.keys():
            raise ValueError(
                f"every override in {path} needs a check_name and a reason: {values}"
            )
        for name in values.keys() & {"tolerance_pct", "bound"}:
            is_date = "-" in values[name][1:]
            values[name] = (
                date.fromisoformat(values[name]) if is_date else int(values[name])
            )
        overrides.append(ThresholdOverride(**values))
    return overrides


def plausible_date_range(today: date) -> tuple[date, date]:
    """Return the earliest and latest plausible record dates. Tomorrow is included to allow for time zones."""
    return DEFAULT_DATE_FLOOR, today + timedelta(days=1)


def bound_tests(
    table: str,
    column: str,
    bounds: tuple[date, date] | tuple[int, int],
    overrides: Sequence[ThresholdOverride],
) -> Iterator[tuple[str, Test]]:
    """Yield (check name, test) for a field's lower and upper bounds, applying any matching overrides."""
    for check_name, operator, bound in zip(
        ("plausibleValueLow", "plausibleValueHigh"), "<>", bounds, strict=True
    ):
        for override in overrides:
            is_applicable = override.check_name == check_name and override.field in (
                None,
                f"{table}.{column}",
            )
            if is_applicable and isinstance(override.bound, type(bound)):
                bound = override.bound
        yield check_name, common.out_of_bounds_test(table, column, operator, bound)


def _build_check(check_name: str, test: Test, field: str) -> Check:
    return Check(check_name, CHECK_KINDS[check_name][0], (test,), field)


def completeness_checks(
    event_tables: Sequence[EventTable] = CORE_EVENT_TABLES,
) -> Iterator[Check]:
    """Yield checks for persons missing from each table and unmapped rows (concept 0) in each main concept field."""
    for table_name in ("observation_period", *(table.name for table in event_tables)):
        yield _build_check(
            "measurePersonCompleteness", CoverageTest(table_name), table_name
        )
    for field in (
        *common.concept_fields(event_tables),
        ("measurement", "unit_concept_id"),
    ):
        yield _build_check(
            "standardConceptRecordCompleteness",
            common.unmapped(*field),
            ".".join(field),
        )


def dashboard_checks(
    today: date,
    overrides: Sequence[ThresholdOverride] = (),
    event_tables: Sequence[EventTable] = CORE_EVENT_TABLES,
) -> Iterator[Check]:
    """Yield the date bound, date-before-birth and completeness checks for the given event tables."""
    for table, column in common.date_fields(event_tables):
        for check_name, test in bound_tests(
            table, column, plausible_date_range(today), overrides
        ):
            yield _build_check(check_name, test, f"{table}.{column}")
    for event in event_tables:
        yield _build_check(
            "plausibleAfterBirth",
            common.before_birth_test(event.name, event.start),
            event.name,
        )
    yield from completeness_checks(event_tables)


def measure_what_runs(
    spark: SparkSession, cdm: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Run `measure`, reporting an `error` instead of counts for checks that cannot run.

    All checks are first run together. On error, they are split by table and then bisected to isolate it.
    """
    try:
        return with_exprs(
            materialize(measure(spark, cdm, checks), "checks"),
            error="CAST(NULL AS string)",
        )
    except _CHECK_EXCEPTIONS as exc:
        if len(checks) == 1:
            return _build_error_result(
                build_check_labels(spark, checks).drop("check_no"), exc
            )
    tables = dict.fromkeys(check.tests[0].table for check in checks)
    check_groups = [
        [check for check in checks if check.tests[0].table == table] for table in tables
    ]
    if len(check_groups) == 1:
        check_groups = [checks[: len(checks) // 2], checks[len(checks) // 2 :]]
    return union_all(measure_what_runs(spark, cdm, group) for group in check_groups)


def count_or_report(described: DataFrame, count: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `count`. On error, return `described` with null counts and the `error`."""
    try:
        return with_exprs(materialize(count(), "checks"), error="CAST(NULL AS string)")
    except _CHECK_EXCEPTIONS as exc:
        return _build_error_result(described, exc)


def _build_error_result(described: DataFrame, exc: Exception) -> DataFrame:
    message = f"{type(exc).__name__}: {exc}".splitlines()[0]
    log.warning("a check could not run: %s", message)
    null_count = lit(None).cast("bigint")
    return described.withColumns(
        {"violating": null_count, "total": null_count, "error": lit(message)}
    )


def with_verdicts(
    counts_df: DataFrame,
    check_kinds: Mapping[str, tuple[str, int]] = CHECK_KINDS,
    overrides: Sequence[ThresholdOverride] = (),
) -> DataFrame:
    """Add pass/fail columns using each check's default or overridden tolerance, with override reasons in `note`.

    A check exactly at its tolerance passes. Checks not listed in `check_kinds` default to zero tolerance.
    """
    category_expr = translate(
        "check_name", {name: config[0] for name, config in check_kinds.items()}
    )
    tolerance_expr = translate(
        "check_name",
        {name: config[1] for name, config in check_kinds.items()},
        default=0,
    )
    for override in overrides:
        if override.tolerance_pct is not None:
            tolerance_expr = (
                f"if({override.matches()}, {override.tolerance_pct}, {tolerance_expr})"
            )
    reason_args = "".join(
        f", if({override.matches()}, {literal(override.reason)}, NULL)"
        for override in overrides
    )
    results_df = with_exprs(
        counts_df,
        category=f"coalesce(category, {category_expr})",
        tolerance_pct=tolerance_expr,
        note=f"nullif(concat_ws(' '{reason_args}), '')",
        pct=f"if(total IS NULL, NULL, {percent('violating', 'total')})",
    )
    return with_exprs(
        results_df, failed="coalesce(100 * violating > tolerance_pct * total, false)"
    )


def evaluate(
    spark: SparkSession,
    cdm: Tables,
    checks: Sequence[Check],
    overrides: Sequence[ThresholdOverride] = (),
) -> DataFrame:
    """Return one row per check with its counts and pass/fail status. An error in one does not stop the others."""
    results_df = with_verdicts(
        measure_what_runs(spark, cdm, checks), overrides=overrides
    )
    return results_df.select("check_name", "field", *VERDICT_COLUMNS)


def summarise_results(results_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Summarise check results as (section, name, n) rows.

    The 'total' section counts checks by status, 'category' counts failures by category, and 'check' lists
    the `top_n` check names with the most failures.
    """
    status_counts_expr = """stack(3, 'passed', count_if(NOT failed AND error IS NULL), 'failed', count_if(failed),
        'errored', count(error)) AS (name, n)"""

    def count_failures_by(section: str, column: str) -> DataFrame:
        failed_df = results_df.where("failed").selectExpr(
            f"'{section}' AS section", f"{column} AS name"
        )
        return failed_df.groupBy("section", "name").agg(*exprs("count(*) AS n"))

    return union_all(
        [
            results_df.selectExpr("'total' AS section", status_counts_expr),
            count_failures_by("category", "category"),
            count_failures_by("check", "check_name")
            .orderBy(desc("n"), "name")
            .limit(top_n),
        ]
    )
