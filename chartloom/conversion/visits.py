"""Convert FHIR Encounters to CDM visits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.conversion.records import LINEAGE_COLUMNS
from chartloom.functions.literals import translate
from chartloom.functions.references import reference_key
from chartloom.operators.frames import with_exprs
from chartloom.operators.joins import lookup
from chartloom.schemas.concepts import (
    EHR_RECORD,
    EMERGENCY_VISIT,
    INPATIENT_VISIT,
    OUTPATIENT_VISIT,
)

# Maps HL7 encounter class codes to visit concepts.
VISIT_CONCEPTS = {
    "IMP": INPATIENT_VISIT,
    "ACUTE": INPATIENT_VISIT,
    "NONAC": INPATIENT_VISIT,
    "AMB": OUTPATIENT_VISIT,
    "OBSENC": OUTPATIENT_VISIT,
    "VR": OUTPATIENT_VISIT,
    "HH": OUTPATIENT_VISIT,
    "EMER": EMERGENCY_VISIT,
}


def with_provider_and_care_site_keys(records: DataFrame) -> DataFrame:
    """Add join keys for the provider and care site that each record references."""
    return with_exprs(
        records,
        provider_key=reference_key("provider"),
        care_site_key=reference_key("care_site"),
    )


def classify_visits(records: DataFrame, persons: DataFrame) -> DataFrame:
    """Return Encounter records with their `person_id`, `destination` and rejection `reason`, if any."""
    return (
        lookup(
            with_provider_and_care_site_keys(records.where("kind = 'visit'")),
            persons,
            ["patient_key"],
        )
        .selectExpr("*", "if(person_id IS NULL, 'unknown_patient', fault) AS reason")
        .selectExpr(
            *LINEAGE_COLUMNS,
            "if(reason IS NULL, 'visit_occurrence', 'rejected') AS destination",
            "reason",
            "person_id",
            "provider_key",
            "care_site_key",
            "start_date",
            "end_date",
            "source_value",
            f"bigint({translate('source_value', VISIT_CONCEPTS, 0)}) AS concept_id",
        )
    )


def join_provider_and_care_site(
    visits: DataFrame, providers: DataFrame, care_sites: DataFrame
) -> DataFrame:
    """Add `provider_id` and `care_site_id`, which are null if the reference is missing or unresolved."""
    with_provider = lookup(visits, providers, ["provider_key"])
    with_care_site = lookup(
        with_provider, care_sites, ["care_site_key"], keys_like=visits
    )
    return with_care_site.drop("provider_key", "care_site_key")


def build_visit_table(visits: DataFrame) -> DataFrame:
    """Build the `visit_occurrence` table, plus the Encounter id. A missing end date defaults to the start date."""
    return visits.where("destination = 'visit_occurrence'").selectExpr(
        "row_id AS visit_occurrence_id",
        "resource_id AS source_id",
        "person_id",
        "concept_id AS visit_concept_id",
        "start_date AS visit_start_date",
        "coalesce(end_date, start_date) AS visit_end_date",
        f"{EHR_RECORD}L AS visit_type_concept_id",
        "provider_id",
        "care_site_id",
        "source_value AS visit_source_value",
    )
