"""Generate and run every kind of check for every table, field and concept of a CDM.

Checks are not configured per field: they are derived from each field's name, type and position in the CDM
schema. Pass the tables as stored, so that missing fields and type mismatches are detected.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.derived.periods import read_observation_periods
from chartloom.functions.literals import translate
from chartloom.operators.frames import exprs, literal_table, union_all, with_exprs
from chartloom.operators.intervals import collapse_intervals
from chartloom.quality import common, dashboard, per_concept, plausibility
from chartloom.quality.checks import (
    COMPLETENESS,
    CONFORMANCE,
    PLAUSIBILITY,
    Check,
    CoverageTest,
    ForeignKeyTest,
    ParentTable,
    QueryTest,
    RowTest,
    Test,
    ValueTest,
)
from chartloom.quality.common import CONCEPT, PERSON, VISIT_SPAN
from chartloom.runtime.concurrency import run_concurrently
from chartloom.schemas.cdm import (
    CDM_FIELDS,
    CONDITION,
    DRUG,
    EVENT_TABLES,
    FACT_TABLES,
    MEASUREMENT,
    Field,
)
from chartloom.sources.database import Tables, empty_table

# The category and failure threshold (percentage of violating rows allowed) for each kind of check.
_CHECK_KINDS = {
    **dashboard.CHECK_KINDS,
    **plausibility.KINDS,
    "cdmTable": (CONFORMANCE, 0),
    "cdmField": (CONFORMANCE, 0),
    "cdmDatatype": (CONFORMANCE, 0),
    "isRequired": (CONFORMANCE, 0),
    "isPrimaryKey": (CONFORMANCE, 0),
    "isForeignKey": (CONFORMANCE, 0),
    "fkDomain": (CONFORMANCE, 0),
    "fkClass": (CONFORMANCE, 0),
    "isStandardValidConcept": (CONFORMANCE, 0),
    "withinVisitDates": (CONFORMANCE, 5),
    "conceptFollowsSourceMapping": (CONFORMANCE, 5),
    "conceptInHierarchy": (CONFORMANCE, 0),
    "measureValueCompleteness": (COMPLETENESS, 100),
    "sourceConceptRecordCompleteness": (COMPLETENESS, 10),
    "sourceValueCompleteness": (COMPLETENESS, 10),
    "measureConditionEraCompleteness": (COMPLETENESS, 0),
    "plausibleStartBeforeEnd": (PLAUSIBILITY, 1),
    "plausibleBeforeDeath": (PLAUSIBILITY, 1),
    "measureObservationPeriodOverlap": (PLAUSIBILITY, 0),
    "commonestUnitOfTest": (PLAUSIBILITY, 5),
}

_STANDARD_TABLES = [table for table in CDM_FIELDS if table != "etl_provenance"]

_TYPE_FAMILIES = (
    {"tinyint", "smallint", "int", "bigint"},
    {"float", "double", "decimal"},
    {"timestamp", "timestamp_ntz"},
)

# The expected domain of a concept field, keyed by column name suffix.
_EXPECTED_DOMAINS = {
    "_type_concept_id": "Type Concept",
    **{table.concept: table.domain for table in EVENT_TABLES},
    **{
        f"{domain.lower()}_concept_id": domain
        for domain in ("Gender", "Race", "Ethnicity", "Unit", "Route")
    },
}

# The (min, max) plausible values of numeric fields.
_PLAUSIBLE_RANGES = {
    "month_of_birth": (1, 12),
    "day_of_birth": (1, 31),
    "days_supply": (1, 365),
    "refills": (0, 24),
}

# To allow for administrative delays, records may be dated up to 60 days after death and 7 days either side of a visit.
_LONG_AFTER_DEATH = "day > date_add(death_date, 60)"
_OUTSIDE_VISIT_WINDOW = (
    "day NOT BETWEEN date_sub(first_day, 7) AND date_add(last_day, 7)"
)

_DEATH = ParentTable("death", "person_id", ("max(death_date) AS death_date",))
_PARENTS_BY_TABLE = {parent.table: parent for parent in (PERSON, VISIT_SPAN)}

# A (check kind, test) pair.
NamedTest = tuple[str, Test]


def _is_compatible_type(actual_type: str, expected_type: str) -> bool:
    base_type = actual_type.partition("(")[0]
    return base_type == expected_type or any(
        {base_type, expected_type} <= family for family in _TYPE_FAMILIES
    )


def _concept_tests(table: str, column: str) -> Iterator[NamedTest]:
    yield "isForeignKey", common.orphan_key_test(table, column, CONCEPT)
    if column.endswith("source_concept_id"):
        yield "sourceConceptRecordCompleteness", common.unmapped(table, column)
        return
    yield "standardConceptRecordCompleteness", common.unmapped(table, column)
    is_nonstandard_or_invalid = "key <> 0 AND NOT (is_standard AND is_valid)"
    yield "isStandardValidConcept", ForeignKeyTest(
        table, column, CONCEPT, is_nonstandard_or_invalid
    )
    for suffix, domain in _EXPECTED_DOMAINS.items():
        if column.endswith(suffix):
            yield "fkDomain", common.domain_mismatch_test(table, column, domain)
    if table in ("drug_era", "dose_era") and column == "drug_concept_id":
        yield "fkClass", common.non_ingredient_test(table)


def _count_persons_with_unmerged_periods(cdm: Tables) -> DataFrame:
    merged = collapse_intervals(
        read_observation_periods(cdm).where("start_date <= end_date"), ["person_id"], 1
    )
    return merged.groupBy("person_id").agg(
        *exprs("bigint(max(events) > 1) AS violating", "1L AS total")
    )


def _count_diagnosed_persons_without_era(cdm: Tables) -> DataFrame:
    diagnosed = (
        cdm[CONDITION.name]
        .where(f"{CONDITION.concept} <> 0")
        .select("person_id")
        .distinct()
    )
    with_era = (
        cdm["condition_era"].selectExpr("person_id", "true AS has_era").distinct()
    )
    joined = diagnosed.join(with_era, "person_id", "left")
    return joined.selectExpr("bigint(has_era IS NULL) AS violating", "1L AS total")


def _with_check_name(kind: str, count: Callable[[], DataFrame]) -> DataFrame:
    return with_exprs(count(), check_name=f"'{kind}'")


class CheckCatalogue:
    """The checks that apply to a CDM, based on which tables and fields exist with a compatible type.

    If `rules` (a table like `plausibility_rules`) is given, genders, units and values are checked per concept.
    Otherwise, measurements are only checked against the most common unit for their concept.
    """

    def __init__(
        self,
        cdm: Tables,
        today: date,
        overrides: Sequence[dashboard.ThresholdOverride] = (),
        excluded: Collection[str] = (),
        rules: DataFrame | None = None,
    ):
        self._rules = rules
        self._cdm = cdm
        self._today = today
        self._overrides = overrides
        self._tables = [table for table in _STANDARD_TABLES if table not in excluded]
        self._stored = {
            table: dict(cdm[table].dtypes) for table in self._tables if table in cdm
        }
        self._usable = {
            table: {
                f.name: f
                for f in CDM_FIELDS[table]
                if _is_compatible_type(dtypes.get(f.name, ""), f.type)
            }
            for table, dtypes in self._stored.items()
        }

    def _has(self, table: str, *columns: str) -> bool:
        return all(column in self._usable.get(table, ()) for column in columns)

    def _layout_counts(self, spark: SparkSession) -> DataFrame:
        """Check that each table and field exists with a compatible type, using only the schemas."""
        results = [("cdmTable", table, table in self._stored) for table in self._tables]
        for table, dtypes in self._stored.items():
            for field in CDM_FIELDS[table]:
                results.append(
                    ("cdmField", f"{table}.{field.name}", field.name in dtypes)
                )
                if field.name in dtypes:
                    results.append(
                        (
                            "cdmDatatype",
                            f"{table}.{field.name}",
                            self._has(table, field.name),
                        )
                    )
        schema = {
            "check_name": "string",
            "field": "string",
            "violating": "bigint",
            "total": "bigint",
        }
        return literal_table(
            spark, [(*names, int(not passed), 1) for *names, passed in results], schema
        )

    def _table_tests(self, table: str) -> Iterator[NamedTest]:
        if self._has(table, "person_id") and table != "person":
            yield "measurePersonCompleteness", CoverageTest(table)
        if table == "observation_period":
            yield "measureObservationPeriodOverlap", QueryTest(
                table, _count_persons_with_unmerged_periods
            )
        if table == "condition_era":
            yield "measureConditionEraCompleteness", QueryTest(
                table, _count_diagnosed_persons_without_era
            )

    def _field_tests(self, table: str, field: Field) -> Iterator[NamedTest]:
        column = field.name
        null_test = RowTest(table, f"`{column}` IS NULL")
        yield (
            "isRequired" if field.required else "measureValueCompleteness"
        ), null_test

        referenced_table = column.removesuffix("_id")
        if referenced_table == table:
            yield "isPrimaryKey", ValueTest(table, column)
        elif self._has(referenced_table, column):
            parent = _PARENTS_BY_TABLE.get(
                referenced_table, ParentTable(referenced_table, column)
            )
            yield "isForeignKey", common.orphan_key_test(table, column, parent)
        elif "concept_id" in column:
            yield from _concept_tests(table, column)

        concept_column = column.replace("_source_value", "_concept_id")
        if concept_column != column and self._has(table, concept_column):
            yield "sourceValueCompleteness", ValueTest(
                table, column, f"{concept_column} = 0", allowed=0
            )

        ranges = {
            **_PLAUSIBLE_RANGES,
            "year_of_birth": (dashboard.LIFETIME_DATE_FLOOR.year, self._today.year),
        }
        if column in ranges:
            yield from dashboard.bound_tests(
                table, column, ranges[column], self._overrides
            )
        if field.type == "date" and self._has(table, "person_id"):
            bounds = dashboard.plausible_date_range(self._today)
            yield from dashboard.bound_tests(table, column, bounds, self._overrides)
            yield from self._timing_tests(table, column)

    def _timing_tests(self, table: str, column: str) -> Iterator[NamedTest]:
        """Yield tests comparing a date column with the person's birth and death, the record's start, and its visit."""
        yield "plausibleAfterBirth", common.before_birth_test(table, column)
        if self._has("death", "death_date") and table != "death":
            yield "plausibleBeforeDeath", ForeignKeyTest(
                table, "person_id", _DEATH, _LONG_AFTER_DEATH, day=column
            )
        start_column = next(
            field.name for field in self._usable[table].values() if field.type == "date"
        )
        has_visits = self._has(table, VISIT_SPAN.key) and self._has(
            VISIT_SPAN.table, VISIT_SPAN.key
        )
        if column != start_column:
            yield "plausibleStartBeforeEnd", common.end_before_start_test(
                table, start_column, column
            )
        elif has_visits and table != VISIT_SPAN.table:
            yield "withinVisitDates", ForeignKeyTest(
                table, VISIT_SPAN.key, VISIT_SPAN, _OUTSIDE_VISIT_WINDOW, day=column
            )

    def checks(self) -> Iterator[Check]:
        """Yield the table-level and field-level checks."""
        for table, fields in self._usable.items():
            tests = {table: self._table_tests(table)}
            tests |= {
                f"{table}.{name}": self._field_tests(table, field)
                for name, field in fields.items()
            }
            for label, named_tests in tests.items():
                for kind, test in named_tests:
                    yield Check(kind, _CHECK_KINDS[kind][0], (test,), label)

    def _concept_counters(self) -> Iterator[tuple[str, Callable[[], DataFrame]]]:
        cdm = self._cdm
        coded_tables = [
            table
            for table in FACT_TABLES
            if self._has(table.name, table.concept, table.source_concept)
        ]
        hierarchy_tables = [
            table for table in coded_tables if table in (CONDITION, DRUG)
        ]
        if coded_tables and "concept_relationship" in cdm:
            yield "conceptFollowsSourceMapping", partial(
                per_concept.against_source_mapping, cdm, coded_tables
            )
        if hierarchy_tables and "concept_ancestor" in cdm:
            yield "conceptInHierarchy", partial(
                per_concept.outside_hierarchy, cdm, hierarchy_tables
            )
        if self._rules is None and self._has(
            MEASUREMENT.name, MEASUREMENT.concept, "unit_concept_id"
        ):
            yield "commonestUnitOfTest", partial(
                per_concept.in_unusual_units, cdm[MEASUREMENT.name]
            )

    def _rule_counts(self, spark: SparkSession) -> DataFrame:
        """Evaluate the plausibility rules, treating excluded tables as empty."""
        empty_tables = {
            table.name: empty_table(spark, table.name) for table in EVENT_TABLES
        }
        filtered_cdm = ChainMap(
            {name: df for name, df in empty_tables.items() if name not in self._tables},
            self._cdm,
        )
        counts = plausibility.evaluate_plausibility_rules(filtered_cdm, self._rules)
        return with_exprs(
            counts, field=translate("check_name", plausibility.CHECKED_FIELDS)
        )

    def run(self, spark: SparkSession) -> DataFrame:
        """Return one row per check in the format of `dashboard.evaluate`, plus its concept and unit ids.

        A check that cannot run reports an `error` and does not block the others.
        """
        tasks = [
            partial(dashboard.measure_what_runs, spark, self._cdm, list(self.checks()))
        ]
        for kind, count in self._concept_counters():
            check_metadata = literal_table(spark, [(kind,)], {"check_name": "string"})
            tasks.append(
                partial(
                    dashboard.count_or_report,
                    check_metadata,
                    partial(_with_check_name, kind, count),
                )
            )
        if self._rules is not None:
            tasks.append(partial(self._rule_counts, spark))
        schema_counts = with_exprs(
            self._layout_counts(spark),
            concept_id="bigint(NULL)",
            unit_concept_id="bigint(NULL)",
        )
        results = dashboard.with_verdicts(
            union_all([schema_counts, *run_concurrently(spark, tasks)]),
            _CHECK_KINDS,
            self._overrides,
        )
        return results.select(
            "check_name",
            "field",
            "concept_id",
            "unit_concept_id",
            *dashboard.VERDICT_COLUMNS,
        )
