"""Schemas for the fields that the conversion reads from each FHIR R4 resource type.

Dates are kept as strings: they may be partial, and a time zone conversion must not shift them to another day.
"""

# The reference is a variant so that a JSON number can be distinguished from a numeric string.
REFERENCE = "struct<reference: variant>"
# An arbitrary JSON object, for cases where it matters which keys are present.
ANY_OBJECT = "map<string, variant>"
CODEABLE_CONCEPT = "struct<coding: array<struct<system: string, code: string>>>"
PERIOD = "struct<start: string, end: string>"
META = "struct<versionId: string, lastUpdated: string>"

RESOURCE_SCHEMAS = {
    "Patient": {
        "gender": "string",
        "birthDate": "string",
        "extension": """array<struct<url: string, extension: array<struct<
            url: string, valueString: string, valueCoding: struct<display: string>>>>>""",
    },
    "Organization": {
        "name": "string",
        "type": f"array<{CODEABLE_CONCEPT}>",
        "address": """array<struct<
            line: array<string>, city: string, state: string, postalCode: string, country: string>>""",
    },
    "Practitioner": {
        "gender": "string",
        "identifier": "array<struct<system: string, value: string>>",
        "name": "array<struct<prefix: array<string>, given: array<string>, family: string>>",
    },
    "Encounter": {
        "status": "string",
        "class": "struct<code: string>",
        "subject": REFERENCE,
        "period": PERIOD,
        "serviceProvider": REFERENCE,
        "participant": f"array<struct<individual: {REFERENCE}>>",
    },
    "Condition": {
        "subject": REFERENCE,
        "code": CODEABLE_CONCEPT,
        "verificationStatus": CODEABLE_CONCEPT,
        "clinicalStatus": CODEABLE_CONCEPT,
        "onsetDateTime": "string",
        "recordedDate": "string",
        "abatementDateTime": "string",
    },
    "Observation": {
        "status": "string",
        "subject": REFERENCE,
        "encounter": REFERENCE,
        "code": CODEABLE_CONCEPT,
        "effectiveDateTime": "string",
        "issued": "string",
        "valueQuantity": "struct<value: double, unit: string, code: string>",
        "valueCodeableConcept": CODEABLE_CONCEPT,
        "valueString": "string",
    },
    "MedicationRequest": {
        "status": "string",
        "subject": REFERENCE,
        "encounter": REFERENCE,
        "medicationCodeableConcept": CODEABLE_CONCEPT,
        "authoredOn": "string",
    },
    "Procedure": {
        "status": "string",
        "subject": REFERENCE,
        "encounter": REFERENCE,
        "code": CODEABLE_CONCEPT,
        "performedPeriod": PERIOD,
        "performedDateTime": "string",
    },
    "Immunization": {
        "status": "string",
        "patient": REFERENCE,
        "encounter": REFERENCE,
        "vaccineCode": CODEABLE_CONCEPT,
        "occurrenceDateTime": "string",
        "lotNumber": "string",
    },
    "MedicationAdministration": {
        "status": "string",
        "subject": REFERENCE,
        "context": ANY_OBJECT,
        "encounter": REFERENCE,
        "medicationCodeableConcept": CODEABLE_CONCEPT,
        "effectiveDateTime": "string",
        "effectivePeriod": PERIOD,
    },
    "AllergyIntolerance": {
        "patient": REFERENCE,
        "code": CODEABLE_CONCEPT,
        "verificationStatus": CODEABLE_CONCEPT,
        "criticality": "string",
        "recordedDate": "string",
        "onsetDateTime": "string",
    },
    "Device": {
        "status": "string",
        "patient": REFERENCE,
        "type": CODEABLE_CONCEPT,
        "manufactureDate": "string",
        "udiCarrier": "array<struct<deviceIdentifier: string>>",
    },
}

MAPPED_TYPES = tuple(RESOURCE_SCHEMAS)
ENTITY_TYPES = ("Patient", "Organization", "Practitioner")
# Within a file, fact ids are assigned in this resource type order.
FACT_TYPES = tuple(
    name for name in MAPPED_TYPES if name not in (*ENTITY_TYPES, "Encounter")
)
# Resource types that make up a single patient's record.
CLINICAL_TYPES = ("Patient", "Encounter", *FACT_TYPES)
# Resource types that are not patient-specific and are referenced by many patients' records.
SHARED_TYPES = ("Practitioner", "Organization", "Location", "Medication")

# Maps code system URIs to vocabulary ids: standard URIs first, then the placeholder URIs on reserved
# domains that synthetic data uses. The three tuples below also list both forms.
CODE_SYSTEMS = {
    "http://snomed.info/sct": "SNOMED",
    "http://snomed.info/sct/32506021000036107": "SNOMED",
    "http://loinc.org": "LOINC",
    "http://www.nlm.nih.gov/research/umls/rxnorm": "RxNorm",
    "http://hl7.org/fhir/sid/icd-10": "ICD10",
    "http://hl7.org/fhir/sid/icd-10-cm": "ICD10CM",
    "http://unitsofmeasure.org": "UCUM",
    "http://hl7.org/fhir/sid/cvx": "CVX",
    "http://snomed.example/sct": "SNOMED",
    "http://snomed.example/sct/edition": "SNOMED",
    "http://loinc.example": "LOINC",
    "http://rxnorm.example": "RxNorm",
    "http://sid.example/icd-10": "ICD10",
    "http://sid.example/icd-10-cm": "ICD10CM",
    "http://units.example": "UCUM",
    "http://sid.example/cvx": "CVX",
}
NPI_SYSTEMS = ("http://hl7.org/fhir/sid/us-npi", "http://sid.example/us-npi")
RACE_EXTENSIONS = (
    "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race",
    "http://profile.example/us-core-race",
)
ETHNICITY_EXTENSIONS = (
    "http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity",
    "http://profile.example/us-core-ethnicity",
)
