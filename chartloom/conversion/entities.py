"""Build the person, care site, location and provider tables referenced by visits and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from chartloom.conversion.records import LINEAGE_COLUMNS
from chartloom.functions.literals import is_in, translate
from chartloom.functions.text import join_words
from chartloom.operators.frames import exprs
from chartloom.operators.joins import lookup
from chartloom.operators.numbering import number_rows
from chartloom.schemas.concepts import FEMALE, MALE

_TABLE_BY_RESOURCE_TYPE = {
    "Patient": "person",
    "Organization": "care_site",
    "Practitioner": "provider",
}

# The join key that records use to reference each table.
JOIN_KEYS = {
    "person": "patient_key",
    "provider": "provider_key",
    "care_site": "care_site_key",
    "visit_occurrence": "visit_key",
}

_ENTITY_COLUMNS = (
    *LINEAGE_COLUMNS,
    "birth_text",
    "gender_source_value",
    "race_source_value",
    "ethnicity_source_value",
    "entity_name",
    "npi",
    "source_value",
    "address",
)


def classify_entities(records: DataFrame) -> DataFrame:
    """Return the entity records with their `destination` and, if rejected, the `reason`.

    Every patient's file repeats the organizations and practitioners it references, so only the first
    occurrence of each is loaded and the rest are marked as duplicates. Patients are not deduplicated.
    """
    entities = records.where("kind = 'entity'")
    dedup_keys = ["resource_type", "resource_id"]
    position_expr = "struct(file_path, pos)"
    occurrences = entities.where("resource_type <> 'Patient'").selectExpr(
        *dedup_keys, f"{position_expr} AS copy"
    )
    first_occurrences = occurrences.groupBy(*dedup_keys).agg(
        *exprs("min(copy) AS first_copy")
    )
    destination = f"""CASE
        WHEN fault IS NOT NULL THEN 'rejected'
        WHEN first_copy <> {position_expr} THEN 'duplicate'
        ELSE {translate("resource_type", _TABLE_BY_RESOURCE_TYPE)} END"""
    joined = lookup(entities, first_occurrences, dedup_keys)
    return joined.selectExpr(
        *_ENTITY_COLUMNS, f"{destination} AS destination", "fault AS reason"
    )


def build_crosswalk(records_with_ids: DataFrame, table: str) -> DataFrame:
    """Map each join key of `table` to its row id. Keys are unique, so joins do not fan out.

    If several loaded rows share a source id, references resolve to the last one.
    """
    rows = records_with_ids.where(
        f"destination = '{table}' AND resource_id IS NOT NULL"
    )
    by_key = rows.groupBy(*exprs(f"resource_id AS {JOIN_KEYS[table]}"))
    return by_key.agg(*exprs(f"max(row_id) AS {table}_id"))


def resolve_gender(entities: DataFrame, concept: DataFrame) -> DataFrame:
    """Add `named_gender`, the concept id matched from the source value, and `gender_concept_id`.

    The latter is 0 unless the concept exists in the vocabulary, which preserves referential integrity.
    """
    gender_expr = rf"""CASE
        WHEN gender_source_value RLIKE r'(?i)^male\z' THEN {MALE}L
        WHEN gender_source_value RLIKE r'(?i)^female\z' THEN {FEMALE}L END"""
    gender_concepts = concept.where(is_in("concept_id", (MALE, FEMALE)))
    gender_lookup = gender_concepts.selectExpr(
        "concept_id AS named_gender", "true AS is_listed"
    ).distinct()
    return (
        entities.selectExpr("*", f"{gender_expr} AS named_gender")
        .join(broadcast(gender_lookup), "named_gender", "left")
        .selectExpr("*", "if(is_listed, named_gender, 0L) AS gender_concept_id")
        .drop("is_listed")
    )


def build_person_table(entities: DataFrame, concept: DataFrame) -> DataFrame:
    """Build the `person` table. Missing birth date components stay null.

    Race and ethnicity keep their source values and are left unmapped rather than inferred from the text.
    """
    return resolve_gender(entities.where("destination = 'person'"), concept).selectExpr(
        "row_id AS person_id",
        "resource_id AS person_source_value",
        "gender_concept_id",
        "gender_source_value",
        "int(left(birth_text, 4)) AS year_of_birth",
        "int(nullif(substr(birth_text, 6, 2), '')) AS month_of_birth",
        "int(nullif(substr(birth_text, 9, 2), '')) AS day_of_birth",
        "if(length(birth_text) = 10, CAST(date(birth_text) AS timestamp_ntz), NULL) AS birth_datetime",
        "0L AS race_concept_id",
        "0L AS ethnicity_concept_id",
        "race_source_value",
        "ethnicity_source_value",
    )


def build_provider_table(entities: DataFrame, concept: DataFrame) -> DataFrame:
    """Build the `provider` table."""
    return resolve_gender(
        entities.where("destination = 'provider'"), concept
    ).selectExpr(
        "row_id AS provider_id",
        "resource_id AS provider_source_value",
        "entity_name AS provider_name",
        "npi",
        "gender_concept_id",
        "gender_source_value",
    )


def assign_location_ids(entities: DataFrame) -> DataFrame:
    """Return (location_id, address) for each distinct care site address.

    Addresses have no source ids, so care sites with the same address share a location. Ids are assigned
    in order of each location's first care site, so later sites never change an existing id.
    """
    sites = entities.where(
        "destination = 'care_site' AND concat_ws('', address.*) <> ''"
    )
    addresses = sites.groupBy("address").agg(*exprs("min(row_id) AS first_site"))
    return number_rows(addresses, "location_id", ["first_site"]).drop("first_site")


def build_location_table(addresses: DataFrame) -> DataFrame:
    """Build the `location` table from the output of `assign_location_ids`."""
    label = join_words(
        "array(address.address_1, address.city, address.state, address.zip)"
    )
    return addresses.selectExpr(
        "location_id",
        "address.*",
        f"coalesce({label}, '<no address>') AS location_source_value",
    )


def build_care_site_table(entities: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build the `care_site` table. Organization type is not a place of service, so it stays unmapped."""
    return lookup(
        entities.where("destination = 'care_site'"), addresses, ["address"]
    ).selectExpr(
        "row_id AS care_site_id",
        "resource_id AS care_site_source_value",
        "entity_name AS care_site_name",
        "0L AS place_of_service_concept_id",
        "source_value AS place_of_service_source_value",
        "location_id",
    )
