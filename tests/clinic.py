"""A minimal OMOP vocabulary and FHIR resource builders. All patients and codes are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chartloom.sources.deliveries import Deliveries
from tests.support import table

SNOMED = "http://snomed.info/sct"
UCUM = "http://unitsofmeasure.org"

(
    DISEASE,
    HISTORY,
    TEST,
    SURGERY,
    PILL,
    PUMP,
    SITE,
    OLD,
    DEAD_END,
    UNIT,
    COMBINATION,
    VACCINE,
) = range(101, 113)
INGREDIENT_A, INGREDIENT_B = 201, 202

_CONCEPTS = [
    (DISEASE, "disease", "Condition", "S"),
    (100, "disease", "Condition", None),
    (HISTORY, "history", "Observation", "S"),
    (TEST, "test", "Measurement", "S"),
    (SURGERY, "surgery", "Procedure", "S"),
    (PILL, "007", "Drug", "S"),
    (PUMP, "pump", "Device", "S"),
    (SITE, "site", "Spec Anatomic Site", "S"),
    (OLD, "old", "Observation", None),
    (DEAD_END, "dead-end", "Condition", None),
    (COMBINATION, "combination", "Drug", "S"),
    (VACCINE, "vaccine", "Drug", "S"),
    (INGREDIENT_A, "a", "Drug", "S"),
    (INGREDIENT_B, "b", "Drug", "S"),
    (UNIT, "mg", "Unit", "S"),
    (8532, "F", "Gender", "S"),
    (0, "none", "Metadata", None),
]
_MAPS_TO = [(OLD, HISTORY), (OLD, DISEASE), (OLD, 100), (DEAD_END, OLD)]
_ANCESTORS = [
    (INGREDIENT_A, PILL),
    (INGREDIENT_A, COMBINATION),
    (INGREDIENT_B, COMBINATION),
    (VACCINE, VACCINE),
]


def vocabulary(spark: SparkSession) -> dict[str, DataFrame]:
    concepts = [
        {
            "concept_id": concept_id,
            "concept_code": code,
            "domain_id": domain,
            "standard_concept": standard,
            "vocabulary_id": "UCUM" if domain == "Unit" else "SNOMED",
            "concept_class_id": (
                "Ingredient" if concept_id in (INGREDIENT_A, INGREDIENT_B) else "Other"
            ),
        }
        for concept_id, code, domain, standard in _CONCEPTS
    ]
    rows_by_table = {
        "concept": concepts,
        "concept_relationship": [
            {"concept_id_1": a, "concept_id_2": b, "relationship_id": "Maps to"}
            for a, b in _MAPS_TO
        ],
        "concept_ancestor": [
            {"ancestor_concept_id": a, "descendant_concept_id": b}
            for a, b in _ANCESTORS
        ],
        "vocabulary": [
            {"vocabulary_id": "None", "vocabulary_version": "v9"},
            {"vocabulary_id": "X", "vocabulary_version": "w"},
        ],
    }
    return {name: table(spark, name, rows) for name, rows in rows_by_table.items()}


def ref(pointer: str) -> dict:
    return {"reference": pointer}


def coded(code: str | None, system: str | None = SNOMED) -> dict:
    return {
        "coding": [{"system": system, "code": code}, {"system": SNOMED, "code": "pump"}]
    }


def resource(resource_type: str, resource_id: str | None, **members) -> dict:
    return {"resourceType": resource_type, "id": resource_id, **members}


def patient(resource_id: str | None, **members) -> dict:
    return resource(
        "Patient",
        resource_id,
        **{"gender": "female", "birthDate": "1970-05-06", **members},
    )


def encounter(resource_id: str, who: str = "ann", **members) -> dict:
    defaults = {
        "subject": ref(f"Patient/{who}"),
        "class": {"code": "AMB"},
        "period": {"start": "2015-01-01", "end": "2015-01-03"},
    }
    return resource("Encounter", resource_id, **defaults | members)


_FACT_MEMBERS = {
    "Condition": ("subject", "code", "onsetDateTime"),
    "Observation": ("subject", "code", "effectiveDateTime"),
    "MedicationRequest": ("subject", "medicationCodeableConcept", "authoredOn"),
    "Procedure": ("subject", "code", "performedDateTime"),
    "Immunization": ("patient", "vaccineCode", "occurrenceDateTime"),
    "MedicationAdministration": (
        "subject",
        "medicationCodeableConcept",
        "effectiveDateTime",
    ),
    "AllergyIntolerance": ("patient", "code", "recordedDate"),
    "Device": ("patient", "type", "manufactureDate"),
}


def fact(
    resource_type: str,
    resource_id: str | None,
    value: str,
    who: str = "ann",
    when: str | None = "2015-01-02",
    **members,
) -> dict:
    """Build a clinical resource with code `value`, patient `who` and date `when` in its type's fields."""
    defaults = dict(
        zip(
            _FACT_MEMBERS[resource_type],
            (ref(f"Patient/{who}"), coded(value), when),
            strict=True,
        )
    )
    return resource(resource_type, resource_id, **defaults | members)


def bundle(*resources: dict | None) -> dict:
    return {
        "resourceType": "Bundle",
        "entry": [{"resource": item} for item in resources],
    }


def _text(content: dict | str) -> str:
    return content if isinstance(content, str) else json.dumps(content)


def make_deliveries(
    spark: SparkSession, files: Mapping[str, Iterable | dict | str]
) -> Deliveries:
    """Build Deliveries from contents keyed by path: a list of lines for `.ndjson`, otherwise one document."""
    line_rows, file_rows = [], []
    for path, content in files.items():
        if path.endswith(".ndjson"):
            line_rows += [
                {"file_path": path, "line_no": line_no, "line_text": _text(line)}
                for line_no, line in enumerate(content, 1)
            ]
        else:
            kind = "manifest" if path.endswith("manifest.json") else "source"
            file_rows.append({"file_path": path, "kind": kind, "body": _text(content)})
    return Deliveries(
        table(spark, "export_lines", line_rows), table(spark, "json_files", file_rows)
    )


def write_files(base_dir: Path, files: Mapping[str, Iterable | dict | str]) -> str:
    """Write `files`, given as for `make_deliveries`, under `base_dir` and return the directory path."""
    for name, content in files.items():
        path = base_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, list):
            content = "".join(f"{_text(line)}\n" for line in content)
        path.write_bytes(_text(content).encode())
    return str(base_dir)
