"""Flatten resources of every mapped type into one narrow table of records.

The types differ mainly in the paths to a few common fields: patient, visit, code, status and dates.
`_FIELD_MAPPINGS` defines those paths, so each JSON document is parsed once and downstream logic is shared.
To map another type, declare its schema, add it here, and add a route for it in `facts`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartloom.conversion.resources import parse_resources, select_resources
from chartloom.functions.codes import (
    first_code,
    first_system,
    plain_system,
    system_to_vocabulary,
)
from chartloom.functions.dates import is_partial_date, parse_iso_date
from chartloom.functions.literals import case_when, is_in, translate
from chartloom.functions.references import (
    has_non_null_field,
    reference_key,
    reference_text,
)
from chartloom.functions.text import first_non_empty, join_words, parse_json_text
from chartloom.operators.frames import literal_table, with_exprs
from chartloom.schemas.fhir import (
    ENTITY_TYPES,
    ETHNICITY_EXTENSIONS,
    FACT_TYPES,
    MAPPED_TYPES,
    META,
    NPI_SYSTEMS,
    RACE_EXTENSIONS,
    RESOURCE_SCHEMAS,
)
from chartloom.schemas.ledger import ADDRESS

# The JSON type of these fields varies by resource type, so the shared schema reads them as strings.
_AMBIGUOUS_FIELDS = ("name", "type")

_REFERENCE_FIELDS = ("patient", "visit", "provider", "care_site")
# Nearly every record has these two references, so their join keys are derived here. The others occur
# only on visits and stay raw references until visits are processed.
_KEYED_REFERENCE_FIELDS = ("patient", "visit")

# The unparsed last-updated timestamp. Its path is the same for all resource types.
_LAST_UPDATED_COLUMN = "updated_text"

_VALUE_TYPES = {
    "is_excluded": "boolean",
    "start_text": "string",
    "end_text": "string",
    "start_is_fallback": "boolean",
    "code_system": "string",
    "source_value": "string",
    "value_as_number": "double",
    "value_source_value": "string",
    "unit_code": "string",
    "unit_source_value": "string",
    "status_source_value": "string",
    "stop_reason": "string",
    "lot_number": "string",
    "unique_device_id": "string",
    "birth_text": "string",
    "gender_source_value": "string",
    "race_source_value": "string",
    "ethnicity_source_value": "string",
    "entity_name": "string",
    "npi": "string",
    "address": ADDRESS,
}


def _parse_ambiguous_field(resource_type: str, field: str) -> str:
    """Return a SQL expression that parses an ambiguous field using the schema of `resource_type`."""
    return parse_json_text(f"doc.{field}", RESOURCE_SCHEMAS[resource_type][field])


def _code_fields(concept_expr: str) -> dict[str, str]:
    return {
        "code_system": first_system(concept_expr),
        "source_value": first_code(concept_expr),
    }


def _has_excluded_status(status: str, *excluded_statuses: str) -> str:
    """Return a SQL predicate for a status denylist. Missing or unknown statuses are not excluded."""
    return is_in(status, (*excluded_statuses, "entered-in-error"))


def _extension_text(urls: Sequence[str]) -> str:
    """Return a SQL expression for the first text or display value of a race or ethnicity extension."""
    extensions = f"filter(doc.extension, parent -> {is_in('parent.url', urls)})"
    children = f"flatten(array_compact({extensions}.extension))"
    text_children = f"filter({children}, child -> child.url IN ('text', 'ombCategory'))"
    text_expr = "if(child.url = 'text', child.valueString, child.valueCoding.display)"
    return f"get(transform({text_children}, child -> {text_expr}), 0)"


def _practitioner_name() -> str:
    name_parts = "concat(array(get(each.prefix, 0)), coalesce(each.given, array()), array(each.family))"
    return f"get(transform({_parse_ambiguous_field('Practitioner', 'name')}, each -> {join_words(name_parts)}), 0)"


_FIELD_MAPPINGS = {
    "Patient": {
        "birth_text": first_non_empty("doc.birthDate"),
        "gender_source_value": "doc.gender",
        "race_source_value": _extension_text(RACE_EXTENSIONS),
        "ethnicity_source_value": _extension_text(ETHNICITY_EXTENSIONS),
    },
    "Organization": {
        "entity_name": "doc.name",
        "source_value": first_code(
            f"get({_parse_ambiguous_field('Organization', 'type')}, 0)"
        ),
        "address": """get(transform(doc.address, each -> struct(
            get(each.line, 0) AS address_1, each.city AS city, each.state AS state, each.postalCode AS zip,
            each.country AS country_source_value)), 0)""",
    },
    "Practitioner": {
        "entity_name": _practitioner_name(),
        "gender_source_value": "doc.gender",
        "npi": f"get(filter(doc.identifier, each -> {is_in('each.system', NPI_SYSTEMS)}), 0).value",
    },
    "Encounter": {
        "patient": "doc.subject.reference",
        "provider": "get(doc.participant, 0).individual.reference",
        "care_site": "doc.serviceProvider.reference",
        "is_excluded": _has_excluded_status("doc.status", "cancelled", "planned"),
        "start_text": first_non_empty("doc.period.start"),
        "end_text": first_non_empty("doc.period.end"),
        "source_value": "doc.class.code",
    },
    "Condition": {
        "patient": "doc.subject.reference",
        "is_excluded": _has_excluded_status(
            first_code("doc.verificationStatus"), "refuted"
        ),
        "start_text": first_non_empty("doc.onsetDateTime", "doc.recordedDate"),
        "end_text": first_non_empty("doc.abatementDateTime"),
        "start_is_fallback": f"{first_non_empty('doc.onsetDateTime')} IS NULL",
        "status_source_value": first_code("doc.clinicalStatus"),
        **_code_fields("doc.code"),
    },
    "Observation": {
        "patient": "doc.subject.reference",
        "visit": "doc.encounter.reference",
        "is_excluded": _has_excluded_status("doc.status", "cancelled"),
        "start_text": first_non_empty("doc.effectiveDateTime", "doc.issued"),
        "value_as_number": "doc.valueQuantity.value",
        "value_source_value": f"""CASE WHEN doc.valueQuantity.value IS NULL
            THEN coalesce({first_non_empty(first_code("doc.valueCodeableConcept"))}, doc.valueString) END""",
        "unit_code": "doc.valueQuantity.code",
        "unit_source_value": "doc.valueQuantity.unit",
        **_code_fields("doc.code"),
    },
    "MedicationRequest": {
        "patient": "doc.subject.reference",
        "visit": "doc.encounter.reference",
        "is_excluded": _has_excluded_status("doc.status", "draft", "cancelled"),
        "start_text": first_non_empty("doc.authoredOn"),
        "stop_reason": "if(doc.status = 'stopped', 'stopped', NULL)",
        **_code_fields("doc.medicationCodeableConcept"),
    },
    "Procedure": {
        "patient": "doc.subject.reference",
        "visit": "doc.encounter.reference",
        "is_excluded": _has_excluded_status("doc.status", "not-done", "stopped"),
        "start_text": first_non_empty(
            "doc.performedPeriod.start", "doc.performedDateTime"
        ),
        "end_text": first_non_empty("doc.performedPeriod.end"),
        **_code_fields("doc.code"),
    },
    "Immunization": {
        "patient": "doc.patient.reference",
        "visit": "doc.encounter.reference",
        "is_excluded": _has_excluded_status("doc.status", "not-done"),
        "start_text": first_non_empty("doc.occurrenceDateTime"),
        "lot_number": "doc.lotNumber",
        **_code_fields("doc.vaccineCode"),
    },
    "MedicationAdministration": {
        "patient": "doc.subject.reference",
        "visit": f"if({has_non_null_field('doc.context')}, doc.context['reference'], doc.encounter.reference)",
        "is_excluded": _has_excluded_status("doc.status", "not-done", "cancelled"),
        "start_text": first_non_empty(
            "doc.effectiveDateTime", "doc.effectivePeriod.start"
        ),
        **_code_fields("doc.medicationCodeableConcept"),
    },
    "AllergyIntolerance": {
        "patient": "doc.patient.reference",
        "is_excluded": _has_excluded_status(
            first_code("doc.verificationStatus"), "refuted"
        ),
        "start_text": first_non_empty("doc.recordedDate", "doc.onsetDateTime"),
        "value_source_value": "doc.criticality",
        **_code_fields("doc.code"),
    },
    "Device": {
        "patient": "doc.patient.reference",
        "is_excluded": _has_excluded_status("doc.status"),
        "start_text": first_non_empty("doc.manufactureDate"),
        "unique_device_id": "get(doc.udiCarrier, 0).deviceIdentifier",
        **_code_fields(_parse_ambiguous_field("Device", "type")),
    },
}

_RECORD_KIND = f"""CASE
    WHEN {is_in("resource_type", FACT_TYPES)} THEN 'fact'
    WHEN resource_type = 'Encounter' THEN 'visit'
    WHEN {is_in("resource_type", ENTITY_TYPES)} THEN 'entity'
    ELSE 'other' END"""

_REJECT_REASON = f"""CASE
    WHEN malformed THEN 'malformed'
    WHEN kind = 'entity' AND resource_id IS NULL THEN 'no_id'
    WHEN resource_type = 'Patient' THEN CASE
        WHEN birth_text IS NULL THEN 'no_date'
        WHEN NOT {is_partial_date("birth_text")} THEN 'invalid_date' END
    WHEN kind IN ('visit', 'fact') THEN CASE
        WHEN is_excluded THEN 'excluded_status'
        WHEN start_text IS NULL THEN 'no_date'
        WHEN start_date IS NULL OR (end_text IS NOT NULL AND end_date IS NULL) THEN 'invalid_date' END
    END"""

# The columns that identify a record's source resource.
LINEAGE_COLUMNS = ("file_path", "pos", "resource_type", "resource_id")


def _get_required_fields(mappings: Mapping[str, Mapping[str, str]]) -> dict[str, str]:
    """Return the schema of the top-level JSON fields that `mappings` read. The parser skips all others."""
    return {
        field: (
            "string"
            if field in _AMBIGUOUS_FIELDS
            else RESOURCE_SCHEMAS[resource_type][field]
        )
        for resource_type, expressions in mappings.items()
        for field in re.findall(r"\bdoc\.(\w+)", " ".join(expressions.values()))
    }


def _extract_fields(
    raw_resources: DataFrame, types: Sequence[str] | None, fields: Sequence[str]
) -> DataFrame:
    """Parse resources of `types` (all if None), replacing `json` with the identity columns and `fields`."""
    mappings = {
        name: {
            field: expr
            for field, expr in _FIELD_MAPPINGS[name].items()
            if field in fields
        }
        for name in types or MAPPED_TYPES
    }
    schema = _get_required_fields(mappings) | (
        {"meta": META} if _LAST_UPDATED_COLUMN in fields else {}
    )
    resources = (
        select_resources(raw_resources, types, schema)
        if types
        else parse_resources(raw_resources, schema)
    )
    # Every field branches on the resource type, and comparing integers is much faster than comparing strings.
    type_ids = {name: i for i, name in enumerate(mappings)}
    with_type_id = resources.selectExpr(
        "*", f"{translate('resource_type', type_ids, -1)} AS type_no"
    )

    def build_field_expr(field: str) -> str:
        if field == _LAST_UPDATED_COLUMN:
            return "doc.meta.lastUpdated"
        expr_by_type = {
            type_ids[name]: mapping[field]
            for name, mapping in mappings.items()
            if field in mapping
        }
        if field in _REFERENCE_FIELDS:
            return reference_text(
                case_when("type_no", expr_by_type, "CAST(NULL AS variant)")
            )
        return case_when(
            "type_no", expr_by_type, f"CAST(NULL AS {_VALUE_TYPES[field]})"
        )

    passthrough_columns = [
        column for column in resources.columns if column not in ("json", "doc")
    ]
    return with_type_id.selectExpr(
        *passthrough_columns,
        *(f"{build_field_expr(field)} AS {field}" for field in fields),
    )


def _with_vocabulary_id(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("*", f"{plain_system('code_system')} AS plain_system")
        .selectExpr("*", f"{system_to_vocabulary('plain_system')} AS vocabulary_id")
        .drop("plain_system")
    )


def extract_records(
    raw_resources: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Flatten each raw JSON resource into one record. Supports batch and streaming input.

    If `types` is given, only resources of those mapped types are kept. Otherwise nothing is dropped, so
    that unmapped and malformed input can be accounted for.

    `kind` is entity, visit, fact or other. `fault` is the record-level validation error, if any; the
    patient reference and code mapping are checked downstream.
    """
    parsed = _extract_fields(
        raw_resources, types, (*_REFERENCE_FIELDS, *_VALUE_TYPES, _LAST_UPDATED_COLUMN)
    ).selectExpr(
        "*",
        *(
            f"{reference_key(field)} AS {field}_key"
            for field in _KEYED_REFERENCE_FIELDS
        ),
        f"{parse_iso_date('start_text')} AS start_date",
        f"{parse_iso_date('end_text')} AS end_date",
        f"{_RECORD_KIND} AS kind",
    )
    return (
        _with_vocabulary_id(parsed)
        .selectExpr("*", f"{_REJECT_REASON} AS fault")
        .drop(
            *_KEYED_REFERENCE_FIELDS,
            "malformed",
            "is_excluded",
            "start_text",
            "end_text",
        )
    )


def get_record_schema(spark: SparkSession) -> dict[str, str]:
    """Return the column names and types produced by `extract_records`."""
    empty_df = literal_table(
        spark, [], {"file_path": "string", "pos": "bigint", "json": "string"}
    )
    return dict(extract_records(empty_df).dtypes)


def extract_codes(raw_resources: DataFrame) -> DataFrame:
    """Extract only each fact's `code_system`, `source_value` and `vocabulary_id`; much cheaper than full records."""
    return _with_vocabulary_id(
        _extract_fields(raw_resources, FACT_TYPES, ("code_system", "source_value"))
    ).drop("malformed")


def extract_patient_keys(raw_resources: DataFrame) -> DataFrame:
    """Extract only the `patient_key` of every fact and Patient, with an `is_loadable` flag for Patients."""
    return with_exprs(
        _extract_fields(
            raw_resources, ("Patient", *FACT_TYPES), ("patient", "birth_text")
        ),
        patient_key=f"if(resource_type = 'Patient', resource_id, {reference_key('patient')})",
        is_loadable=f"resource_id IS NOT NULL AND {is_partial_date('birth_text')}",
    ).drop("malformed", "patient", "birth_text")
