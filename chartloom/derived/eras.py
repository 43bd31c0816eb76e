"""Drug and condition eras: repeated prescriptions or diagnoses merged into continuous intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.functions.dates import day_bin
from chartloom.operators.frames import exprs
from chartloom.operators.intervals import collapse_intervals
from chartloom.operators.joins import in_use, lookup
from chartloom.operators.numbering import number_rows
from chartloom.sources.database import Tables

# Persistence window: the maximum gap, in days, between events in the same era.
PERSISTENCE_DAYS = 30

ERA_KEY = ("person_id", "concept_id")
ERA_ORDER = (*ERA_KEY, "start_date", "end_date")

# Schema of an era before it is assigned an id and its CDM column names.
UNNUMBERED_ERA_SCHEMA = {
    "person_id": "bigint",
    "concept_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "events": "bigint",
    "event_days": "bigint",
}

# Overlapping exposures have their shared days subtracted twice, so `gap_days` is a lower bound.
DRUG_ERA_COLUMNS = (
    "person_id",
    "concept_id AS drug_concept_id",
    "start_date AS drug_era_start_date",
    "end_date AS drug_era_end_date",
    "events AS drug_exposure_count",
    "greatest(datediff(end_date, start_date) + 1 - event_days, 0) AS gap_days",
)

CONDITION_ERA_COLUMNS = (
    "person_id",
    "concept_id AS condition_concept_id",
    "start_date AS condition_era_start_date",
    "end_date AS condition_era_end_date",
    "events AS condition_occurrence_count",
)


def map_drugs_to_ingredients(vocabulary: Tables) -> DataFrame:
    """Return (drug_concept_id, concept_id) pairs that map each drug to its standard ingredients."""
    ingredients = vocabulary["concept"].where(
        "concept_class_id = 'Ingredient' AND standard_concept = 'S'"
    )
    return (
        vocabulary["concept_ancestor"]
        .selectExpr(
            "ancestor_concept_id AS concept_id",
            "descendant_concept_id AS drug_concept_id",
        )
        .join(ingredients, "concept_id", "left_semi")
    )


def expand_to_ingredients(exposures: DataFrame, ingredient_map: DataFrame) -> DataFrame:
    """Return one row per exposure and ingredient (`concept_id`), so a brand or dose change continues an era.

    Combination products yield multiple rows, and products without an ingredient are dropped. The mapping is
    first filtered to the products in use, so that a large vocabulary does not force a shuffle of the exposures.
    """
    mapped_exposures = exposures.where("drug_concept_id <> 0")
    used_ingredient_map = in_use(ingredient_map, mapped_exposures, ["drug_concept_id"])
    return lookup(
        mapped_exposures, used_ingredient_map, ["drug_concept_id"], "inner"
    ).selectExpr(
        "drug_exposure_id",
        "concept_id",
        "person_id",
        "drug_exposure_start_date AS start_date",
        "coalesce(drug_exposure_end_date, drug_exposure_start_date) AS end_date",
    )


def compute_drug_eras(
    exposures: DataFrame, vocabulary: Tables, gap_days: int = PERSISTENCE_DAYS
) -> DataFrame:
    """Compute drug eras without ids, in the output schema of `collapse_intervals`."""
    intervals = expand_to_ingredients(exposures, map_drugs_to_ingredients(vocabulary))
    return collapse_intervals(intervals, ERA_KEY, gap_days)


def compute_condition_eras(
    conditions: DataFrame, gap_days: int = PERSISTENCE_DAYS
) -> DataFrame:
    """Compute condition eras without ids. A missing end date defaults to the start date, the only known day."""
    intervals = conditions.where("condition_concept_id <> 0").selectExpr(
        "person_id",
        "condition_concept_id AS concept_id",
        "condition_start_date AS start_date",
        "coalesce(condition_end_date, condition_start_date) AS end_date",
    )
    return collapse_intervals(intervals, ERA_KEY, gap_days)


def build_drug_era_table(eras: DataFrame) -> DataFrame:
    """Build the `drug_era` table from the output of `compute_drug_eras`."""
    return number_rows(eras, "drug_era_id", ERA_ORDER).selectExpr(
        "drug_era_id", *DRUG_ERA_COLUMNS
    )


def build_condition_era_table(eras: DataFrame) -> DataFrame:
    """Build the `condition_era` table from the output of `compute_condition_eras`."""
    numbered = number_rows(eras, "condition_era_id", ERA_ORDER)
    return numbered.selectExpr("condition_era_id", *CONDITION_ERA_COLUMNS)


def summarise_ingredients(eras: DataFrame, concept: DataFrame) -> DataFrame:
    """Return exposure, era and person counts, and the mean and maximum era duration, per ingredient."""
    duration_days = "datediff(end_date, start_date)"
    summary = eras.groupBy(*exprs("concept_id AS ingredient_concept_id")).agg(
        *exprs(
            "sum(events) AS exposures",
            "count(*) AS eras",
            "count(DISTINCT person_id) AS persons",
            f"avg({duration_days}) AS mean_era_days",
            f"max({duration_days}) AS longest_era_days",
        )
    )
    concept_names = concept.selectExpr(
        "concept_id AS ingredient_concept_id", "concept_name AS ingredient_name"
    )
    return concept_names.join(summary, "ingredient_concept_id")


def count_switches(eras: DataFrame, within_days: int = PERSISTENCE_DAYS) -> DataFrame:
    """Count how often an era of one ingredient is followed by an era of another 1 to `within_days` days later.

    Uses a range join on person and date bins of `within_days` days. An ingredient starts or ends about once
    per bin, so the join produces few rows beyond the actual switches.
    """
    valid_eras = eras.where("start_date <= end_date")
    end_bin = day_bin("end_date", within_days)
    era_ends = valid_eras.selectExpr(
        "person_id",
        "concept_id AS from_concept_id",
        "end_date",
        f"explode(array({end_bin}, {end_bin} + 1)) AS bin",
    )
    era_starts = valid_eras.selectExpr(
        "person_id",
        "concept_id AS to_concept_id",
        "start_date",
        f"{day_bin('start_date', within_days)} AS bin",
    )
    gap = "datediff(start_date, end_date)"
    return (
        era_ends.join(era_starts, ["person_id", "bin"])
        .where(
            f"from_concept_id <> to_concept_id AND {gap} BETWEEN 1 AND {within_days}"
        )
        .groupBy("from_concept_id", "to_concept_id")
        .agg(
            *exprs(
                "count(*) AS switches",
                "count(DISTINCT person_id) AS persons",
                f"avg({gap}) AS mean_gap_days",
            )
        )
    )
