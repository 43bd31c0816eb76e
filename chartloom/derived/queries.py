"""Observation period and era queries over a folder of CDM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.derived import eras, periods
from chartloom.runtime.scratch import materialize
from chartloom.sources.database import Database


def derive_observation_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's observation period, from first to last recorded event."""
    return periods.infer_periods(Database(spark, folder))


def ingredient_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per drug exposure and active ingredient."""
    cdm = Database(spark, folder)
    exposures = eras.expand_to_ingredients(
        cdm["drug_exposure"], eras.map_drugs_to_ingredients(cdm)
    )
    return exposures.withColumnRenamed("concept_id", "ingredient_concept_id")


def drug_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Return continuous treatment intervals per person and ingredient, allowing gaps of up to 30 days."""
    cdm = Database(spark, folder)
    return eras.build_drug_era_table(eras.compute_drug_eras(cdm["drug_exposure"], cdm))


def condition_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Return continuous episodes per person and condition, allowing gaps of up to 30 days."""
    return eras.build_condition_era_table(
        eras.compute_condition_eras(Database(spark, folder)["condition_occurrence"])
    )


def era_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return exposure, era and person counts and era durations per ingredient."""
    cdm = Database(spark, folder)
    return eras.summarise_ingredients(
        eras.compute_drug_eras(cdm["drug_exposure"], cdm), cdm["concept"]
    )


def treatment_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count switches from one ingredient to another within 30 days of the end of a drug era."""
    cdm = Database(spark, folder)
    return eras.count_switches(
        materialize(eras.compute_drug_eras(cdm["drug_exposure"], cdm), "eras")
    )
