"""Link, map and route clinical facts of all eight resource types as a single DataFrame.

A fact's target table is determined by the domain of its standard concept, not by its resource type. For
example, a family history sent as a Condition is an observation and must not be counted as a diagnosis.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom.conversion.records import LINEAGE_COLUMNS
from chartloom.functions.literals import case_when, is_in, translate
from chartloom.operators.joins import lookup
from chartloom.schemas.cdm import (
    CONDITION,
    DEVICE,
    DRUG,
    FACT_TABLES,
    MEASUREMENT,
    OBSERVATION,
    PROCEDURE,
    EventTable,
)
from chartloom.schemas.concepts import EHR_ADMINISTRATION, EHR_PRESCRIPTION, EHR_RECORD
from chartloom.schemas.fhir import FACT_TYPES
from chartloom.vocabulary.codes import resolve_codes

_UNIT_VOCABULARY = "UCUM"


@dataclass(frozen=True)
class Route:
    """The allowed target tables for the facts of one resource type.

    Unmapped facts go to the default table, `home`. Facts whose domain has no table in this route also go
    there, with concept 0, unless `rejects_other_domains` is set.
    """

    home: EventTable
    elsewhere: tuple[EventTable, ...] = ()
    type_concept: int = EHR_RECORD
    rejects_other_domains: bool = False

    def table_of_domain(self) -> str:
        """Return a SQL expression mapping `domain_id` to a table name, or to null if this route has none."""
        return translate(
            "domain_id",
            {table.domain: table.name for table in (self.home, *self.elsewhere)},
        )


ROUTES = {
    "Condition": Route(
        CONDITION,
        (OBSERVATION, MEASUREMENT, PROCEDURE, DRUG),
        rejects_other_domains=True,
    ),
    "Observation": Route(OBSERVATION, (MEASUREMENT,)),
    "MedicationRequest": Route(DRUG, type_concept=EHR_PRESCRIPTION),
    "Procedure": Route(PROCEDURE, (OBSERVATION, MEASUREMENT)),
    "Immunization": Route(DRUG),
    "MedicationAdministration": Route(DRUG, type_concept=EHR_ADMINISTRATION),
    "AllergyIntolerance": Route(OBSERVATION),
    "Device": Route(DEVICE),
}

DEFAULT_TABLE = translate(
    "resource_type", {name: route.home.name for name, route in ROUTES.items()}
)

# Sort order for assigning fact ids: file, then resource type, then position in the file.
FACT_ORDER = (
    "file_path",
    translate("resource_type", {name: i for i, name in enumerate(FACT_TYPES)}),
    "pos",
)


def filter_fact_records(records: DataFrame) -> DataFrame:
    return records.where("kind = 'fact'")


def get_distinct_codes(facts: DataFrame) -> DataFrame:
    """Return the distinct (vocabulary_id, concept_code) pairs of the facts' codes and units."""
    stack_expr = (
        f"stack(2, vocabulary_id, source_value, '{_UNIT_VOCABULARY}', unit_code)"
    )
    return facts.selectExpr(f"{stack_expr} AS (vocabulary_id, concept_code)").distinct()


def resolve_units(
    facts: DataFrame, code_map: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add `unit_concept_id`: 0 for an Observation without a known unit, null for other types."""
    units = code_map.where(f"vocabulary_id = '{_UNIT_VOCABULARY}'")
    units = units.selectExpr("concept_code AS unit_code", "concept_id AS unit")
    return (
        lookup(facts, units, ["unit_code"], keys_like=keys_like)
        .selectExpr(
            "*",
            "if(resource_type = 'Observation', coalesce(unit, 0), NULL) AS unit_concept_id",
        )
        .drop("unit")
    )


def route_by_domain(facts: DataFrame) -> DataFrame:
    """Assign each linked and mapped fact a `destination` and derive the column values for that table."""
    domain_table = case_when(
        "resource_type",
        {name: route.table_of_domain() for name, route in ROUTES.items()},
    )
    strict_types = [
        name for name, route in ROUTES.items() if route.rejects_other_domains
    ]
    is_strict = is_in("resource_type", strict_types)
    reason = f"""CASE
        WHEN person_id IS NULL THEN 'unknown_patient'
        WHEN fault IS NOT NULL THEN fault
        WHEN concept_id <> 0 AND domain_table IS NULL AND {is_strict} THEN 'no_target_table' END"""
    destination = (
        f"if(reason IS NULL, coalesce(domain_table, {DEFAULT_TABLE}), 'rejected')"
    )
    # Drug exposures require an end date. Default to the start date rather than impute a duration.
    end_date = f"""CASE
        WHEN destination = '{DRUG.name}' THEN coalesce(end_date, start_date)
        WHEN {is_in("destination", (table.name for table in FACT_TABLES if table.end))} THEN end_date END"""
    type_concept = translate(
        "resource_type", {name: route.type_concept for name, route in ROUTES.items()}
    )
    return (
        facts.selectExpr("*", f"{domain_table} AS domain_table")
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr("*", f"{destination} AS destination")
        .selectExpr(
            *LINEAGE_COLUMNS,
            "destination",
            "reason",
            "person_id",
            "visit_key",
            "if(domain_table IS NULL, 0L, concept_id) AS concept_id",
            "concept_id AS resolved_concept_id",
            "source_concept_id",
            "source_value",
            "code_system",
            "vocabulary_id",
            "domain_id",
            "outcome",
            f"bigint({type_concept}) AS type_concept_id",
            "start_date",
            f"{end_date} AS end_date",
            "start_is_fallback",
            "value_as_number",
            "value_source_value",
            f"if(destination = '{OBSERVATION.name}', value_source_value, NULL) AS value_as_string",
            "unit_concept_id",
            "unit_source_value",
            f"if(destination = '{CONDITION.name}', status_source_value, NULL) AS status_source_value",
            "stop_reason",
            "lot_number",
            "unique_device_id",
        )
    )


def classify_facts(
    records: DataFrame, persons: DataFrame, code_map: DataFrame
) -> DataFrame:
    """Return the fact records with their person, concepts, `destination` and, if rejected, the `reason`."""
    facts = filter_fact_records(records)
    mapped = resolve_units(resolve_codes(facts, code_map), code_map, keys_like=facts)
    return route_by_domain(
        lookup(mapped, persons, ["patient_key"], keys_like=facts, prefer_hash=True)
    )


def build_fact_table(facts: DataFrame, table: EventTable) -> DataFrame:
    """Select the facts routed to `table` using its column names. Extra columns are dropped on write."""
    return facts.where(f"destination = '{table.name}'").selectExpr(
        f"row_id AS {table.id}",
        "person_id",
        f"concept_id AS {table.concept}",
        *(
            f"{column} AS {alias}"
            for column, alias in zip(
                ("start_date", "end_date"), table.dates, strict=False
            )
        ),
        f"type_concept_id AS {table.type_concept}",
        "visit_occurrence_id",
        f"source_value AS {table.source_value}",
        f"source_concept_id AS {table.source_concept}",
        "value_as_number",
        "value_as_string",
        "value_source_value",
        "unit_concept_id",
        "unit_source_value",
        "status_source_value AS condition_status_source_value",
        "stop_reason",
        "lot_number",
        "unique_device_id",
    )
