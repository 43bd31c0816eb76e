"""Find the individual rows that violate checks so that they can be fixed.

Each test type has a finder function that takes a batch of tests, grouped as in `checks.measure`,
and returns (slot, row_id, person_id, violations) for the violating rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from chartloom.functions.literals import case_when, stack
from chartloom.operators.frames import exprs, literal_table, union_all
from chartloom.operators.joins import lookup
from chartloom.quality.checks import (
    Check,
    CoverageTest,
    ForeignKeyTest,
    QueryTest,
    RowTest,
    Test,
    ValueTest,
    group_tests_by_batch,
)
from chartloom.runtime.concurrency import run_concurrently
from chartloom.sources.database import Tables

_CHECK_METADATA_COLUMNS = {
    "slot": "int",
    "check_name": "string",
    "cdm_table": "string",
    "category": "string",
    "description": "string",
}


def _select_with_row_ids(cdm: Tables, table: str, *columns: str) -> DataFrame:
    return cdm[table].selectExpr(f"{table}_id AS row_id", "person_id", *columns)


def _find_row_violations(cdm: Tables, tests: Sequence[RowTest]) -> DataFrame:
    flag_exprs = [
        f"{slot}, bigint(({test.among}) AND ({test.violates}))"
        for slot, test in enumerate(tests)
    ]
    return _select_with_row_ids(
        cdm, tests[0].table, stack(flag_exprs, "slot, violations")
    ).where("violations = 1")


def _find_foreign_key_violations(
    cdm: Tables, tests: Sequence[ForeignKeyTest]
) -> DataFrame:
    """Validate each distinct (slot, key, day) once, then join the small invalid set back to the child rows."""
    fks_by_table = defaultdict(list)
    for slot, test in enumerate(tests):
        fks_by_table[test.table].append(
            f"struct({slot} AS slot, bigint({test.column}) AS key, date({test.day}) AS day)"
        )
    child_df = union_all(
        _select_with_row_ids(cdm, table, stack(fks, "pointer"))
        for table, fks in fks_by_table.items()
    )
    violations_expr = case_when(
        "slot",
        {
            slot: f"if({test.violates}, {test.weight}, 0L)"
            for slot, test in enumerate(tests)
        },
    )
    invalid_keys_df = (
        child_df.select("pointer")
        .distinct()
        .select("pointer", "pointer.*")
        .join(tests[0].parent.describe(cdm), "key", "left")
        .selectExpr("pointer", f"{violations_expr} AS violations")
        .where("violations > 0")
    )
    return lookup(child_df, invalid_keys_df, ["pointer"], "inner").select(
        "pointer.slot", "row_id", "person_id", "violations"
    )


def _find_coverage_violations(cdm: Tables, tests: Sequence[CoverageTest]) -> DataFrame:
    def find_unreferenced_persons(slot: int, test: CoverageTest) -> DataFrame:
        persons_df = _select_with_row_ids(
            cdm, "person", f"{slot} AS slot", "1L AS violations"
        )
        referenced_df = (
            cdm[test.table]
            .where(test.among)
            .selectExpr(f"{test.column} AS person_id")
            .distinct()
        )
        return (persons_df if test.every_copy else persons_df.distinct()).join(
            referenced_df, "person_id", "left_anti"
        )

    return union_all(
        find_unreferenced_persons(slot, test) for slot, test in enumerate(tests)
    )


def _find_duplicate_values(cdm: Tables, tests: Sequence[ValueTest]) -> DataFrame:
    """Report each value that exceeds its allowed count once, on the row with the lowest ID."""

    def find_duplicates(slot: int, test: ValueTest) -> DataFrame:
        values_df = _select_with_row_ids(
            cdm, test.table, f"if({test.flagged}, {test.column}, NULL) AS value"
        )
        return (
            values_df.groupBy("value")
            .agg(*exprs("min(struct(row_id, person_id)) AS first", "count(value) AS n"))
            .where(f"n > {test.allowed}")
            .selectExpr(f"{slot} AS slot", "first.*", "1L AS violations")
        )

    return union_all(find_duplicates(slot, test) for slot, test in enumerate(tests))


def _find_query_violations(cdm: Tables, tests: Sequence[QueryTest]) -> DataFrame:
    if tests[0].offenders is None:
        raise ValueError(
            f"a check on {tests[0].table} counts violations that it cannot pin on rows"
        )
    return (
        tests[0]
        .offenders(cdm)
        .selectExpr("0 AS slot", "row_id", "person_id", "violations")
    )


_VIOLATION_FINDERS = {
    RowTest: _find_row_violations,
    ForeignKeyTest: _find_foreign_key_violations,
    CoverageTest: _find_coverage_violations,
    ValueTest: _find_duplicate_values,
    QueryTest: _find_query_violations,
}


def _get_violation_table(test: Test) -> str:
    return "person" if isinstance(test, CoverageTest) else test.table


def find_violating_rows(
    spark: SparkSession, cdm: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Return (check_name, cdm_table, row_id, category, person_id, violations, description), with no row limit.

    `violations` is each row ID's contribution to its check, so it sums to that check's violation count.
    """

    def find_batch_violations(test_type: type, checks_by_test: dict) -> DataFrame:
        metadata = [
            (
                slot,
                check.name,
                _get_violation_table(test),
                check.category,
                check.description,
            )
            for slot, (test, check_indices) in enumerate(checks_by_test.items())
            for check in (checks[i] for i in check_indices)
        ]
        violations_df = _VIOLATION_FINDERS[test_type](cdm, list(checks_by_test))
        return violations_df.join(
            broadcast(literal_table(spark, metadata, _CHECK_METADATA_COLUMNS)), "slot"
        )

    batch_dfs = run_concurrently(
        spark,
        (
            partial(find_batch_violations, test_type, tests)
            for (test_type, _), tests in group_tests_by_batch(checks).items()
        ),
    )
    group_keys = ("check_name", "cdm_table", "row_id", "category", "person_id")
    totals_df = (
        union_all(batch_dfs)
        .groupBy(*group_keys, "description")
        .agg(*exprs("sum(violations) AS violations"))
    )
    return totals_df.select(*group_keys, "violations", "description")
