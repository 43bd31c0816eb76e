"""Define data quality checks and evaluate them in batches to minimise table scans.

A check has a name and one or more tests. Tests of the same type share computation: all row tests on a table
run in one aggregation, and all tests against the same parent table use one join. Each test type exposes a
`batch` key, which is equal for tests that can run together, and a `measure` method that returns
(slot, violating, total) for a batch, where `slot` is the test's index in the batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.literals import stack
from chartloom.operators.frames import exprs, literal_table, union_all
from chartloom.sources.database import Tables

CONFORMANCE = "conformance"
COMPLETENESS = "completeness"
PLAUSIBILITY = "plausibility"


def _aggregate_by_slot(
    df: DataFrame, aggregates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Aggregate `df` in one pass, returning a (slot, violating, total) row per pair of expressions."""
    result_structs = ", ".join(
        f"struct({slot} AS slot, bigint({violating}) AS violating, bigint({total}) AS total)"
        for slot, (violating, total) in enumerate(aggregates)
    )
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )


@dataclass(frozen=True)
class RowTest:
    """Counts the rows of `table` that match the `violates` predicate, out of those that match `among`."""

    table: str
    violates: str
    among: str = "true"

    @property
    def batch(self) -> Hashable:
        return self.table

    @staticmethod
    def measure(cdm: Tables, tests: Sequence[RowTest]) -> DataFrame:
        aggregates = [
            (f"count_if(({t.among}) AND ({t.violates}))", f"count_if({t.among})")
            for t in tests
        ]
        return _aggregate_by_slot(cdm[tests[0].table], aggregates)


@dataclass(frozen=True)
class ParentTable:
    """A table referenced by foreign keys on `key`, with aggregate expressions to compute per key."""

    table: str
    key: str
    attributes: tuple[str, ...] = ()

    def describe(self, cdm: Tables) -> DataFrame:
        grouped = cdm[self.table].groupBy(*exprs(f"{self.key} AS key"))
        return grouped.agg(*exprs("count(*) AS parent_rows", *self.attributes))


@dataclass(frozen=True)
class ForeignKeyTest:
    """Counts the rows of `table` that are inconsistent with the `parent` row referenced by `column`.

    The `violates` predicate can use the parent's attributes, `parent_rows` (null if the parent is missing),
    the foreign key as `key`, and the child row's date as `day`. Each violating row counts `weight` times.
    """

    table: str
    column: str
    parent: ParentTable
    violates: str
    day: str = "NULL"
    weight: str = "1"

    @property
    def batch(self) -> Hashable:
        return self.parent

    @property
    def link(self) -> tuple[str, str, str]:
        """The child table, foreign key and date expression. Tests with the same link share row counts."""
        return self.table, self.column, self.day

    @property
    def rule(self) -> str:
        """The SQL aggregate that sums violations from the row counts. Tests with the same rule share it."""
        return f"sum(if({self.violates}, count * {self.weight}, 0))"

    @staticmethod
    def measure(cdm: Tables, tests: Sequence[ForeignKeyTest]) -> DataFrame:
        links = list(dict.fromkeys(test.link for test in tests))
        rules = list(dict.fromkeys(test.rule for test in tests))
        slot_mappings = [
            f"{slot}, {links.index(t.link)}, {rules.index(t.rule)}"
            for slot, t in enumerate(tests)
        ]
        fks_by_table = defaultdict(list)
        for link_index, (table, column, day) in enumerate(links):
            fks_by_table[table].append(f"{link_index}, bigint({column}), date({day})")

        child_dfs = (
            cdm[table].selectExpr(stack(fks, "link, key, day"))
            for table, fks in fks_by_table.items()
        )
        # Pre-aggregate before the join to limit skew: a hot key is reduced to one row per link and day.
        return (
            union_all(child_dfs)
            .groupBy("link", "key", "day")
            .count()
            .join(tests[0].parent.describe(cdm), "key", "left")
            .groupBy("link")
            .agg(*exprs(f"array({', '.join(rules)}) AS by_rule", "sum(count) AS total"))
            .selectExpr("*", stack(slot_mappings, "slot, slot_link, slot_rule"))
            .where("link = slot_link")
            .selectExpr("slot", "by_rule[slot_rule] AS violating", "total")
        )


@dataclass(frozen=True)
class CoverageTest:
    """Counts persons not referenced by `column` of `table`. `every_copy` also counts duplicate person rows."""

    table: str
    column: str = "person_id"
    among: str = "true"
    every_copy: bool = False

    batch = None

    @staticmethod
    def measure(cdm: Tables, tests: Sequence[CoverageTest]) -> DataFrame:
        reference_dfs = [
            cdm[t.table]
            .where(t.among)
            .selectExpr(f"{t.column} AS person_id", f"{1 << slot}L AS bit")
            for slot, t in enumerate(tests)
        ]
        coverage_df = (
            union_all(
                [cdm["person"].selectExpr("person_id", "0L AS bit"), *reference_dfs]
            )
            .groupBy("person_id")
            .agg(*exprs("count_if(bit = 0) AS copies", "bit_or(bit) AS seen"))
            .where("copies > 0")
        )
        aggregates = []
        for slot, test in enumerate(tests):
            weight = "copies" if test.every_copy else "1"
            aggregates.append(
                (f"sum((1 - getbit(seen, {slot})) * {weight})", f"sum({weight})")
            )
        return _aggregate_by_slot(coverage_df, aggregates)


@dataclass(frozen=True)
class ValueTest:
    """Counts the distinct values of `column` that occur in more than `allowed` rows matching `flagged`."""

    table: str
    column: str
    flagged: str = "true"
    allowed: int = 1

    batch = None

    @staticmethod
    def measure(cdm: Tables, tests: Sequence[ValueTest]) -> DataFrame:
        values_df = union_all(
            cdm[test.table].selectExpr(
                f"{slot} AS slot",
                f"{test.allowed} AS allowed",
                f"string({test.column}) AS value",
                f"{test.flagged} AS flagged",
            )
            for slot, test in enumerate(tests)
        )
        return (
            values_df.where("value IS NOT NULL")
            .groupBy("slot", "allowed", "value")
            .agg(*exprs("count_if(flagged) AS n"))
            .groupBy("slot")
            .agg(*exprs("count_if(n > allowed) AS violating", "count(*) AS total"))
        )


@dataclass(frozen=True)
class QueryTest:
    """A custom test whose `query` returns (violating, total) rows, which are summed.

    The optional `offenders` query returns (row_id, person_id, violations) for the violating rows.
    """

    table: str
    query: Callable[[Tables], DataFrame]
    offenders: Callable[[Tables], DataFrame] | None = None

    @property
    def batch(self) -> Hashable:
        return self.query

    @staticmethod
    def measure(cdm: Tables, tests: Sequence[QueryTest]) -> DataFrame:
        return tests[0].query(cdm).selectExpr("0 AS slot", "violating", "total")


Test = RowTest | ForeignKeyTest | CoverageTest | ValueTest | QueryTest


@dataclass(frozen=True)
class Check:
    """A named check whose counts are summed across its tests."""

    name: str
    category: str
    tests: tuple[Test, ...]
    field: str | None = None
    description: str | None = None


_LABEL_COLUMNS = {"check_name": "string", "field": "string", "category": "string"}


def build_check_labels(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Return each check's name, field and category, keyed by its index in `checks` as `check_no`."""
    rows = [
        (check_no, check.name, check.field, check.category)
        for check_no, check in enumerate(checks)
    ]
    return literal_table(spark, rows, {"check_no": "int", **_LABEL_COLUMNS})


def group_tests_by_batch(
    checks: Sequence[Check],
) -> dict[tuple[type, Hashable], dict[Test, list[int]]]:
    """Group distinct tests by type and `batch`, mapping each to the indices of the checks that use it."""
    batches = defaultdict(lambda: defaultdict(list))
    for check_no, check in enumerate(checks):
        for test in check.tests:
            batches[type(test), test.batch][test].append(check_no)
    return batches


def measure(spark: SparkSession, cdm: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: (check_name, field, category, violating, total)."""
    count_dfs = [
        build_check_labels(spark, checks).selectExpr(
            "*", "0L AS violating", "0L AS total"
        )
    ]
    for (test_type, _), checks_by_test in group_tests_by_batch(checks).items():
        check_no_arrays = ", ".join(
            f"array({', '.join(map(str, indices))})"
            for indices in checks_by_test.values()
        )
        check_no_expr = f"explode(array({check_no_arrays})[slot]) AS check_no"
        count_dfs.append(
            test_type.measure(cdm, list(checks_by_test)).selectExpr(
                check_no_expr, "violating", "total"
            )
        )
    aggregates = [f"max({label}) AS {label}" for label in _LABEL_COLUMNS]
    aggregates += [f"sum({column}) AS {column}" for column in ("violating", "total")]
    return (
        union_all(count_dfs)
        .groupBy("check_no")
        .agg(*exprs(*aggregates))
        .drop("check_no")
    )
