"""Reports that locate data anomalies which pass every structural check but still distort counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chartloom.derived.events import select_events
from chartloom.operators.frames import exprs, union_all
from chartloom.operators.joins import lookup
from chartloom.schemas.cdm import CORE_EVENT_TABLES, MEASUREMENT, VISIT, EventTable
from chartloom.sources.database import Tables


def find_duplicate_events(
    cdm: Tables, tables: Iterable[EventTable] = CORE_EVENT_TABLES
) -> DataFrame:
    """Return one row per group of duplicate events with different ids, such as those from a resent export.

    Duplicates match on person, concept, source value and dates. Measurements must also match on their result.
    """
    report_columns = ["cdm_table", "person_id", "concept_id", "start_date"]

    def find_duplicates(table: EventTable) -> DataFrame:
        value_columns = (
            ("value_as_number", "unit_concept_id", "value_source_value")
            if table == MEASUREMENT
            else ()
        )
        return (
            select_events(cdm, table, table.source_value, *value_columns)
            .groupBy(*report_columns, "end_date", table.source_value, *value_columns)
            .agg(*exprs("min(row_id) AS first_row_id", "count(*) AS copies"))
            .where("copies > 1")
            .select(*report_columns, "first_row_id", "copies")
        )

    return union_all(map(find_duplicates, tables))


def find_visit_person_mismatches(
    cdm: Tables, tables: Iterable[EventTable] = CORE_EVENT_TABLES
) -> DataFrame:
    """Count the facts linked to another person's visit, by table, visit and person.

    The conversion resolves a fact's visit without checking its person, so no other report catches these mismatches.
    """
    facts = union_all(
        select_events(cdm, table, VISIT.id) for table in tables if table != VISIT
    )
    fact_counts = (
        facts.dropna(subset=VISIT.id)
        .groupBy("cdm_table", VISIT.id, "person_id")
        .count()
    )
    visit_persons = cdm[VISIT.name].selectExpr(VISIT.id, "person_id AS visit_person_id")
    return (
        lookup(fact_counts, visit_persons, [VISIT.id], "inner")
        .where("person_id <> visit_person_id")
        .selectExpr(
            "cdm_table", VISIT.id, "visit_person_id", "person_id", "count AS facts"
        )
    )


def find_unmapped_source_values(
    cdm: Tables, tables: Iterable[EventTable] = CORE_EVENT_TABLES
) -> DataFrame:
    """Return each unmapped (concept 0) source value with its counts and date range, to guide mapping work."""
    events = union_all(
        select_events(cdm, table, f"{table.source_value} AS source_value")
        for table in tables
    )
    aggregations = exprs(
        "count(*) AS records",
        "count(DISTINCT person_id) AS persons",
        "min(start_date) AS first_seen",
        "max(start_date) AS last_seen",
    )
    return (
        events.where("concept_id = 0")
        .groupBy("cdm_table", "source_value")
        .agg(*aggregations)
    )
