"""Vocabulary queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.cohorts.definitions import STUDY_COHORTS
from chartloom.conversion.records import extract_codes
from chartloom.conversion.resources import read_resource_texts
from chartloom.operators.frames import exprs
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries
from chartloom.studies.characterisation import count_concept_usage
from chartloom.vocabulary import codes, hierarchy, profile, top_up
from chartloom.vocabulary.downloads import Downloads


def _read_delivered_facts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_codes(
        read_resource_texts(Deliveries.open(spark, folder), keep_digits=False)
    )


def _get_merged_vocabulary(db: Database, *table_names: str) -> dict[str, DataFrame]:
    return top_up.merge_downloads(db, Downloads(db["vocab_lines"]), table_names)


def lookup_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source concept for each code, without following any mapping."""
    return codes.deduplicate_concepts_by_code(Database(spark, folder)["concept"])


def standard_code_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return every code in the vocabulary with its source concept and standard concept."""
    return codes.code_map(Database(spark, folder))


def code_system_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the code systems used in deliveries with the loaded vocabularies to find coverage gaps."""
    return codes.compute_code_system_coverage(
        _read_delivered_facts(spark, folder), Database(spark, folder)
    )


def vocabulary_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen largest vocabularies, with total and standard concept counts."""
    return profile.get_largest_vocabularies(Database(spark, folder)["concept"])


def describe_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attributes, record count and person count of every concept used in an event table."""
    db = Database(spark, folder)
    detail_columns = ("in_vocabulary", "concept_name", "domain_id", "standard_concept")
    return profile.describe(count_concept_usage(db), db["concept"]).select(
        "cdm_table", "concept_id", *detail_columns, "records", "persons"
    )


def concept_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ancestors of each diagnosis concept in use."""
    db = Database(spark, folder)
    diagnoses = db["condition_occurrence"].selectExpr(
        "condition_concept_id AS concept_id"
    )
    return hierarchy.get_ancestors(diagnoses.where("concept_id <> 0"), db)


def concept_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the descendant products of each drug ingredient, with their exposure counts."""
    db = Database(spark, folder)
    products = hierarchy.get_descendants(
        db["concept"].where("concept_class_id = 'Ingredient'"), db
    )
    exposure_counts = (
        db["drug_exposure"].groupBy(*exprs("drug_concept_id AS concept_id")).count()
    )
    joined = products.join(exposure_counts, "concept_id", "left")
    return joined.selectExpr(*products.columns, "coalesce(count, 0) AS exposures")


def concept_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the members of the concept sets that define the three study cohorts."""
    db = Database(spark, folder)
    members = hierarchy.build_concept_sets(
        db, {cohort.cohort_id: cohort.roots for cohort in STUDY_COHORTS}
    )
    return members.join(db["concept"], "concept_id").select(
        "codeset_id", "concept_id", "concept_name"
    )


def vocabulary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the updates to stored concepts that an insert-only merge would silently ignore."""
    db = Database(spark, folder)
    incoming_concepts = Downloads(db["vocab_lines"]).accepted_rows("concept")
    return top_up.find_ignored_updates(incoming_concepts, db["concept"])


def remap_after_top_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered codes whose mapping changes after a vocabulary merge, with affected fact counts."""
    stored = Database(spark, folder)
    merged = _get_merged_vocabulary(stored, "concept", "concept_relationship")
    facts = _read_delivered_facts(spark, folder)
    return codes.find_changed_mappings(
        facts, codes.code_map(stored), codes.code_map(merged)
    )


def ancestor_closure_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ancestor pairs implied by the merged hierarchy but missing from `concept_ancestor`."""
    merged = _get_merged_vocabulary(
        Database(spark, folder), "concept_relationship", "concept_ancestor"
    )
    return hierarchy.find_closure_gaps(merged)


def replacement_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard replacement for each deprecated concept in the merged vocabulary."""
    return hierarchy.resolve_replacements(
        _get_merged_vocabulary(
            Database(spark, folder), "concept", "concept_relationship"
        )
    )
