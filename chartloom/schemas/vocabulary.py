"""Schemas for the standard vocabulary tables, with columns in the same order as the download files."""

VOCABULARY_COLUMNS = {
    "concept": {
        "concept_id": "bigint",
        "concept_name": "string",
        "domain_id": "string",
        "vocabulary_id": "string",
        "concept_class_id": "string",
        "standard_concept": "string",
        "concept_code": "string",
        "valid_start_date": "date",
        "valid_end_date": "date",
        "invalid_reason": "string",
    },
    "concept_relationship": {
        "concept_id_1": "bigint",
        "concept_id_2": "bigint",
        "relationship_id": "string",
        "valid_start_date": "date",
        "valid_end_date": "date",
        "invalid_reason": "string",
    },
    "concept_ancestor": {
        "ancestor_concept_id": "bigint",
        "descendant_concept_id": "bigint",
        "min_levels_of_separation": "int",
        "max_levels_of_separation": "int",
    },
    "vocabulary": {
        "vocabulary_id": "string",
        "vocabulary_name": "string",
        "vocabulary_reference": "string",
        "vocabulary_version": "string",
        "vocabulary_concept_id": "bigint",
    },
    "domain": {
        "domain_id": "string",
        "domain_name": "string",
        "domain_concept_id": "bigint",
    },
    "concept_class": {
        "concept_class_id": "string",
        "concept_class_name": "string",
        "concept_class_concept_id": "bigint",
    },
    "relationship": {
        "relationship_id": "string",
        "relationship_name": "string",
        "is_hierarchical": "string",
        "defines_ancestry": "string",
        "reverse_relationship_id": "string",
        "relationship_concept_id": "bigint",
    },
    "concept_synonym": {
        "concept_id": "bigint",
        "concept_synonym_name": "string",
        "language_concept_id": "bigint",
    },
}

# Key columns used to merge a download into the stored vocabulary.
VOCABULARY_KEYS = {
    "concept": ("concept_id",),
    "concept_relationship": ("concept_id_1", "concept_id_2", "relationship_id"),
    "concept_ancestor": ("ancestor_concept_id", "descendant_concept_id"),
    "vocabulary": ("vocabulary_id",),
    "domain": ("domain_id",),
    "concept_class": ("concept_class_id",),
    "relationship": ("relationship_id",),
    "concept_synonym": ("concept_id", "concept_synonym_name"),
}

# Both tables are required to map source codes to concepts.
REQUIRED_TABLES = ("concept", "concept_relationship")

# Tables read by conversions, quality checks and cohorts.
CORE_TABLES = (*REQUIRED_TABLES, "concept_ancestor")
