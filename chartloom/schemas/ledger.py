"""Schemas for the ledger of conversion outcomes, which incremental loads persist between runs."""

ADDRESS = "struct<address_1: string, city: string, state: string, zip: string, country_source_value: string>"

OUTCOME_COLUMNS = {
    "file_path": "string",
    "pos": "bigint",
    "resource_type": "string",
    "resource_id": "string",
    "destination": "string",
    "reason": "string",
}

ENTITY_COLUMNS = {
    **OUTCOME_COLUMNS,
    "row_id": "bigint",
    "birth_text": "string",
    "gender_source_value": "string",
    "race_source_value": "string",
    "ethnicity_source_value": "string",
    "entity_name": "string",
    "npi": "string",
    "source_value": "string",
    "address": ADDRESS,
}

_EVENT_COLUMNS = {
    **OUTCOME_COLUMNS,
    "row_id": "bigint",
    "person_id": "bigint",
    "concept_id": "bigint",
    "source_value": "string",
    "start_date": "date",
    "end_date": "date",
}

VISIT_COLUMNS = {**_EVENT_COLUMNS, "provider_id": "bigint", "care_site_id": "bigint"}

FACT_COLUMNS = {
    **_EVENT_COLUMNS,
    "visit_occurrence_id": "bigint",
    "type_concept_id": "bigint",
    "source_concept_id": "bigint",
    "resolved_concept_id": "bigint",
    "code_system": "string",
    "vocabulary_id": "string",
    "domain_id": "string",
    "outcome": "string",
    "start_is_fallback": "boolean",
    "value_as_number": "double",
    "value_as_string": "string",
    "value_source_value": "string",
    "unit_concept_id": "bigint",
    "unit_source_value": "string",
    "status_source_value": "string",
    "stop_reason": "string",
    "lot_number": "string",
    "unique_device_id": "string",
}
