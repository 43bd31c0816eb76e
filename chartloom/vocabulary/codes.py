"""Map source codes to standard concepts. Unmapped codes get concept 0; no mapping is ever inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.functions.codes import plain_system
from chartloom.operators.frames import exprs, with_exprs
from chartloom.operators.joins import lookup
from chartloom.sources.database import Tables

CODE_KEY = ["vocabulary_id", "concept_code"]
RESOLUTION_COLUMNS = ("source_concept_id", "concept_id", "domain_id", "outcome")


def deduplicate_concepts_by_code(concept: DataFrame) -> DataFrame:
    """Return one concept per code, preferring standard concepts and then the lowest id."""
    sort_key = "struct(standard_concept IS DISTINCT FROM 'S' AS is_nonstandard, concept_id, domain_id)"
    return (
        concept.where("concept_id IS NOT NULL")
        .groupBy(*CODE_KEY)
        .agg(*exprs(f"min({sort_key}) AS best"))
        .selectExpr(
            *CODE_KEY,
            "best.concept_id",
            "NOT best.is_nonstandard AS is_standard",
            "best.domain_id",
        )
    )


def code_map(vocabulary: Tables) -> DataFrame:
    """Return one row per code, with its source concept and standard concept.

    A non-standard concept follows one 'Maps to' edge, to the standard target with the lowest id. Validity is
    intentionally ignored, because historical records legitimately use codes that are now deprecated.
    """
    return _map_to_standard(
        deduplicate_concepts_by_code(vocabulary["concept"]), vocabulary
    )


def build_code_map_for(codes: DataFrame, vocabulary: Tables) -> DataFrame:
    """Build `code_map` for only the given (vocabulary_id, concept_code) pairs."""
    matched_concepts = vocabulary["concept"].join(codes, CODE_KEY, "left_semi")
    return _map_to_standard(deduplicate_concepts_by_code(matched_concepts), vocabulary)


def _map_to_standard(source_concepts: DataFrame, vocabulary: Tables) -> DataFrame:
    """Map source concepts to standard concepts and their domains.

    A download may contain duplicate rows for a concept. If their domains differ, the lowest `domain_id` is used.
    """
    concept = vocabulary["concept"]
    standard_ids = concept.where("standard_concept = 'S'").selectExpr(
        "concept_id AS concept_id_2"
    )
    domains = (
        concept.where("concept_id <> 0")
        .groupBy("concept_id")
        .agg(*exprs("min(domain_id) domain_id"))
    )
    targets = (
        vocabulary["concept_relationship"]
        .where("relationship_id = 'Maps to'")
        .join(standard_ids, "concept_id_2", "left_semi")
        .groupBy(*exprs("concept_id_1 AS concept_id"))
        .agg(*exprs("min(concept_id_2) AS target"))
    )
    outcome_expr = """CASE
        WHEN is_standard THEN 'standard'
        WHEN target IS NOT NULL THEN 'mapped_to_standard'
        ELSE 'no_standard_target' END"""
    return (
        source_concepts.join(targets, "concept_id", "left")
        .selectExpr(
            *CODE_KEY,
            "concept_id AS source_concept_id",
            "coalesce(if(is_standard, concept_id, target), 0) AS concept_id",
            f"{outcome_expr} AS outcome",
        )
        .join(domains, "concept_id", "left")
        .select(*CODE_KEY, *RESOLUTION_COLUMNS)
    )


def resolve_codes(df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add `RESOLUTION_COLUMNS` from a code map, joining on `vocabulary_id` and `source_value`."""
    by_source_value = mappings.withColumnRenamed("concept_code", "source_value")
    return with_exprs(
        lookup(df, by_source_value, ["vocabulary_id", "source_value"]),
        source_concept_id="coalesce(source_concept_id, 0)",
        concept_id="coalesce(concept_id, 0)",
        outcome="coalesce(outcome, if(vocabulary_id IS NULL, 'unknown_code_system', 'code_not_found'))",
    )


def compute_code_system_coverage(facts: DataFrame, vocabulary: Tables) -> DataFrame:
    """For each code system in use, count the codes found in the vocabulary and the facts mapped."""
    code_system_expr = f"coalesce({plain_system('code_system')}, '') AS code_system"
    code_counts = facts.groupBy(
        *exprs(code_system_expr, "vocabulary_id", "source_value AS concept_code")
    ).count()
    concept_counts = (
        vocabulary["concept"]
        .groupBy("vocabulary_id")
        .agg(*exprs("count(*) AS concepts"))
    )
    return (
        code_counts.join(code_map(vocabulary), CODE_KEY, "left")
        .groupBy("code_system", "vocabulary_id")
        .agg(
            *exprs(
                "sum(count) AS facts",
                "sum(if(concept_id <> 0, count, 0)) AS mapped_facts",
                "count(concept_code) AS distinct_codes",
                "count(outcome) AS codes_found",
            )
        )
        .join(concept_counts, "vocabulary_id", "left")
        .selectExpr(
            "code_system",
            "vocabulary_id",
            "coalesce(concepts, 0) AS concepts_loaded",
            "facts",
            "mapped_facts",
            "distinct_codes",
            "codes_found",
        )
    )


def find_changed_mappings(
    facts: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Return the codes in use whose mapping differs between two code maps, with a fact count for each."""
    used_codes = facts.selectExpr("vocabulary_id", "source_value AS concept_code")
    comparison = used_codes.groupBy(*CODE_KEY).agg(*exprs("count(*) AS facts"))
    id_columns = []
    for prefix, mappings in (("old", old_map), ("new", new_map)):
        renames = {
            name: f"{prefix}_{name}" for name in ("source_concept_id", "concept_id")
        }
        prefixed_mappings = mappings.select(*CODE_KEY, *renames).withColumnsRenamed(
            renames
        )
        comparison = comparison.join(prefixed_mappings, CODE_KEY, "left")
        id_columns += renames.values()
    return (
        comparison.fillna(0, id_columns)
        .where(
            "old_source_concept_id <> new_source_concept_id OR old_concept_id <> new_concept_id"
        )
        .selectExpr(
            "vocabulary_id", "concept_code AS source_value", *id_columns, "facts"
        )
    )
