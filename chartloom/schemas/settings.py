"""Schemas for the optional study and quality check configuration tables stored alongside the CDM tables."""

SETTING_COLUMNS = {
    # One row per drug ingredient and diagnosis assumed to be unrelated to it.
    "negative_controls": {"drug_concept_id": "bigint", "outcome_concept_id": "bigint"},
    # One row per plausible gender, or plausible unit and range, of a concept. A null limit is unbounded.
    "plausibility_rules": {
        "rule_id": "bigint",
        "concept_id": "bigint",
        "gender_concept_id": "bigint",
        "unit_concept_id": "bigint",
        "value_low": "double",
        "value_high": "double",
    },
}
