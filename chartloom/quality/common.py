"""Parent tables, date definitions and test builders shared by all check suites."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from chartloom.functions.literals import literal
from chartloom.quality.checks import ForeignKeyTest, ParentTable, RowTest
from chartloom.schemas.cdm import EventTable

# Default as-of date for the built-in queries, fixed so that their results are reproducible.
# Every suite takes the date as an argument, and the CLI passes the current date.
REPORT_DATE = date(2026, 2, 1)

# Impute a mid-year date when the full birth date is missing, which limits the error to about six months.
BIRTH_DATE_SQL = """coalesce(
    date(birth_datetime), if(year_of_birth BETWEEN -99999 AND 99999, make_date(year_of_birth, 6, 1), NULL))"""

PERSON = ParentTable(
    "person",
    "person_id",
    ("min(year_of_birth) AS year_of_birth", f"min({BIRTH_DATE_SQL}) AS birth_date"),
)
VISIT_SPAN = ParentTable(
    "visit_occurrence",
    "visit_occurrence_id",
    ("min(visit_start_date) AS first_day", "max(visit_end_date) AS last_day"),
)
CONCEPT = ParentTable(
    "concept",
    "concept_id",
    (
        "min(domain_id) AS domain_id",
        "min(concept_class_id) AS concept_class_id",
        "any(standard_concept <=> 'S') AS is_standard",
        "any(invalid_reason IS NULL) AS is_valid",
    ),
)

PERIOD_DATE_COLUMNS = ("observation_period_start_date", "observation_period_end_date")


def orphan_key_test(table: str, column: str, parent: ParentTable) -> ForeignKeyTest:
    """Build a test for foreign keys with no matching parent row. Null keys pass."""
    return ForeignKeyTest(
        table, column, parent, "key IS NOT NULL AND parent_rows IS NULL"
    )


def domain_mismatch_test(table: str, column: str, domain: str) -> ForeignKeyTest:
    """Build a test for non-zero concepts whose vocabulary domain differs from `domain`."""
    return ForeignKeyTest(
        table, column, CONCEPT, f"key <> 0 AND domain_id <> '{domain}'"
    )


def non_ingredient_test(table: str) -> ForeignKeyTest:
    return ForeignKeyTest(
        table, "drug_concept_id", CONCEPT, "concept_class_id <> 'Ingredient'"
    )


def before_birth_test(table: str, column: str) -> ForeignKeyTest:
    return ForeignKeyTest(table, "person_id", PERSON, "day < birth_date", day=column)


def end_before_start_test(table: str, start_column: str, end_column: str) -> RowTest:
    return RowTest(table, f"{end_column} < {start_column}")


def out_of_bounds_test(
    table: str, column: str, operator: str, bound: date | int
) -> RowTest:
    """Build a test for non-null values below ('<') or above ('>') `bound`. Values equal to it pass."""
    return RowTest(
        table, f"{column} {operator} {literal(bound)}", among=f"{column} IS NOT NULL"
    )


def unmapped(table: str, column: str) -> RowTest:
    return RowTest(table, f"{column} = 0")


def date_fields(event_tables: Iterable[EventTable]) -> list[tuple[str, str]]:
    """Return (table, column) pairs for the start and end dates of observation periods and `event_tables`."""
    period_fields = [("observation_period", column) for column in PERIOD_DATE_COLUMNS]
    return period_fields + [
        (table.name, column) for table in event_tables for column in table.dates
    ]


def concept_fields(event_tables: Iterable[EventTable]) -> list[tuple[str, str]]:
    """Return (table, column) pairs for gender, race, ethnicity and each event table's main concept."""
    person_fields = [
        ("person", f"{attribute}_concept_id")
        for attribute in ("gender", "race", "ethnicity")
    ]
    return person_fields + [(table.name, table.concept) for table in event_tables]
