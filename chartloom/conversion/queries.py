"""Expose each conversion stage as a query over a folder containing the landing and vocabulary tables.

Queries that write tables take an `output` folder and default to scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.conversion import entities, issues
from chartloom.conversion.facts import filter_fact_records, build_fact_table
from chartloom.conversion.ledger import get_first_rejects
from chartloom.conversion.records import extract_codes
from chartloom.conversion.resources import (
    LOAD_ORDER,
    extract_reference_keys,
    read_resource_texts,
)
from chartloom.conversion.run import Conversion
from chartloom.conversion.visits import build_visit_table
from chartloom.plans.deliveries import stage_resources
from chartloom.quality import mapping, tracing
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import FACT_TABLES
from chartloom.schemas.fhir import CLINICAL_TYPES, ENTITY_TYPES, FACT_TYPES
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries
from chartloom.vocabulary import codes

_MAPPED_COLUMNS = (
    "concept_id",
    "source_concept_id",
    "source_value",
    "type_concept_id",
    "start_date",
)


def _open_conversion(
    spark: SparkSession, folder: str, types: Sequence[str] | None = None
) -> Conversion:
    return Conversion.of(Deliveries.open(spark, folder), Database(spark, folder), types)


def read_resources(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage every input resource and return its source position, type and id, flagging malformed input."""
    return stage_resources(
        Deliveries.open(spark, folder), Database.for_output(spark, output)
    ).drop("json")


def reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the join key and raw value of every reference to a patient, visit or care site."""
    return extract_reference_keys(
        read_resource_texts(Deliveries.open(spark, folder), keep_digits=False)
    )


def resolve_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve every fact's code to its source and standard concept, whether or not the fact is loadable."""
    raw_resources = read_resource_texts(
        Deliveries.open(spark, folder), keep_digits=False
    )
    facts = materialize(extract_codes(raw_resources).drop("resource_id"), "codes")
    distinct_codes = facts.selectExpr(
        "vocabulary_id", "source_value AS concept_code"
    ).distinct()
    return codes.resolve_codes(
        facts, codes.build_code_map_for(distinct_codes, Database(spark, folder))
    ).select(
        *LOAD_ORDER,
        "resource_type",
        "code_system",
        "source_value",
        "vocabulary_id",
        *codes.RESOLUTION_COLUMNS,
    )


def load_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Convert patients to `person` rows."""
    conversion = _open_conversion(spark, folder, ["Patient"])
    return entities.build_person_table(
        conversion.entities, conversion.vocabulary["concept"]
    )


def load_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Convert distinct organization addresses to `location` rows."""
    organizations = _open_conversion(spark, folder, ["Organization"]).entities
    return entities.build_location_table(entities.assign_location_ids(organizations))


def load_care_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the first occurrence of each organization to a `care_site` row."""
    organizations = _open_conversion(spark, folder, ["Organization"]).entities
    return entities.build_care_site_table(
        organizations, entities.assign_location_ids(organizations)
    )


def load_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the first occurrence of each practitioner to a `provider` row."""
    conversion = _open_conversion(spark, folder, ["Practitioner"])
    return entities.build_provider_table(
        conversion.entities, conversion.vocabulary["concept"]
    )


def load_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Convert encounters to `visit_occurrence` rows linked to their person, provider and care site."""
    return build_visit_table(
        _open_conversion(spark, folder, [*ENTITY_TYPES, "Encounter"]).visits
    )


def link_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the person and visit ids of every fact. Orphaned facts have a null `person_id`."""
    conversion = _open_conversion(spark, folder, CLINICAL_TYPES)
    linked = conversion.link_visits(
        conversion.link_persons(filter_fact_records(conversion.records))
    )
    return linked.select(
        *LOAD_ORDER, "resource_type", "patient_key", "person_id", "visit_occurrence_id"
    )


def _select_loaded_facts(facts: DataFrame, *columns: str) -> DataFrame:
    loaded = facts.where("reason IS NULL")
    return loaded.selectExpr(
        *LOAD_ORDER, "destination AS cdm_table", "person_id", *columns
    )


def _map_facts(
    spark: SparkSession, folder: str, resource_type: str, *columns: str
) -> DataFrame:
    conversion = _open_conversion(spark, folder, ["Patient", resource_type])
    return _select_loaded_facts(conversion.triaged_facts, *_MAPPED_COLUMNS, *columns)


def _map_facts_with_visit(
    spark: SparkSession, folder: str, resource_type: str, *columns: str
) -> DataFrame:
    conversion = _open_conversion(
        spark, folder, ["Patient", "Encounter", resource_type]
    )
    return _select_loaded_facts(
        conversion.linked_facts, "visit_occurrence_id", *_MAPPED_COLUMNS, *columns
    )


def map_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Map conditions to facts, routing each to a table by its concept's domain."""
    return _map_facts(spark, folder, "Condition", "end_date", "status_source_value")


def map_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Map observations to measurements or observations, with their values and units."""
    value_columns = ("value_as_number", "value_source_value", "value_as_string")
    return _map_facts_with_visit(
        spark,
        folder,
        "Observation",
        *value_columns,
        "unit_concept_id",
        "unit_source_value",
    )


def map_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Map prescriptions to drug exposures on their authored date."""
    return _map_facts_with_visit(
        spark, folder, "MedicationRequest", "end_date", "stop_reason"
    )


def map_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Map procedures to procedures, observations or measurements by their concept's domain."""
    return _map_facts_with_visit(spark, folder, "Procedure", "end_date")


def map_immunizations(spark: SparkSession, folder: str) -> DataFrame:
    """Map immunizations to one-day drug exposures with their lot number."""
    return _map_facts_with_visit(
        spark, folder, "Immunization", "end_date", "lot_number"
    )


def map_administrations(spark: SparkSession, folder: str) -> DataFrame:
    """Map medication administrations to one-day drug exposures."""
    return _map_facts_with_visit(spark, folder, "MedicationAdministration", "end_date")


def map_allergies(spark: SparkSession, folder: str) -> DataFrame:
    """Map allergies to observations with their criticality as the value."""
    return _map_facts(
        spark, folder, "AllergyIntolerance", "value_as_string", "value_source_value"
    )


def map_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Map devices to device exposures with their unique identifier, starting on the manufacture date."""
    return _map_facts(spark, folder, "Device", "unique_device_id")


def assemble_facts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the six fact tables, each with its own gapless id sequence, and return their rows."""
    facts = _open_conversion(spark, folder, CLINICAL_TYPES).facts
    tables = {table.name: build_fact_table(facts, table) for table in FACT_TABLES}
    Database.for_output(spark, output).write_all(tables)
    return facts.where("reason IS NULL").selectExpr(
        "destination AS cdm_table",
        "row_id",
        "resource_type",
        *LOAD_ORDER,
        "person_id",
        "visit_occurrence_id",
        "concept_id",
        "type_concept_id",
        "start_date",
        "end_date",
        "unit_concept_id",
    )


def write_provenance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the source file and resource of every loaded row to `etl_provenance`."""
    provenance = _open_conversion(spark, folder).ledger().provenance(datetime.now(UTC))
    return (
        Database.for_output(spark, output)
        .write("etl_provenance", provenance)
        .drop("loaded_at")
    )


def rejected_resources(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write every rejected record to `etl_rejects` with its source position and a single reject reason."""
    rejects = _open_conversion(spark, folder).dry_run().rejects()
    return Database.for_output(spark, output).write("etl_rejects", rejects)


def first_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first eight rejects in load order, with the total reject count."""
    return get_first_rejects(rejected_resources(spark, folder))


def entity_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues in loaded persons, providers and visits."""
    conversion = _open_conversion(
        spark, folder, ["Patient", "Practitioner", "Encounter"]
    )
    concept = conversion.vocabulary["concept"]
    return issues.count_entity_issues(
        conversion.entities, conversion.triaged_visits, concept
    )


def fact_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues in loaded facts to identify the codes that need review."""
    conversion = _open_conversion(spark, folder, ["Patient", *FACT_TYPES])
    return issues.count_issues(conversion.triaged_facts, issues.FACT_ISSUES)


def top_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent data quality issues across the conversion."""
    return issues.get_top_issues(_open_conversion(spark, folder).dry_run().issues())


def routing_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count resources by type and destination, for reconciliation against the input."""
    return _open_conversion(spark, folder).dry_run().routing()


def source_file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return resource and outcome counts for every input file, including empty and malformed files."""
    deliveries = Deliveries.open(spark, folder)
    return (
        Conversion.of(deliveries, Database(spark, folder))
        .dry_run()
        .by_file(deliveries.source_paths())
    )


def unmapped_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of converted rows that are unmapped (concept 0) for each concept field."""
    conversion = _open_conversion(spark, folder, CLINICAL_TYPES)
    return mapping.unmapped_rates(spark, conversion.clinical_preview())


def trace_suspect_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trace converted rows with implausible dates back to their source file and resource."""
    ledger = _open_conversion(spark, folder, CLINICAL_TYPES).ledger()
    return tracing.trace(
        tracing.find_implausible_dates(ledger.clinical_tables()), ledger.provenance()
    ).select(
        "cdm_table",
        "cdm_pk",
        "problem",
        *tracing.SOURCE_COLUMNS,
        "person_source_value",
        "start_date",
    )
