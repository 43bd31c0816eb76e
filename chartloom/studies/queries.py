"""Entry points for the hypertension study analyses, each run on a folder of CDM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.cohorts.definitions import (
    HYPERTENSION_ADULTS,
    NEW_DRUG_USERS,
    STUDY_COHORTS,
    TYPE2_DIABETES,
)
from chartloom.cohorts.generate import generate_cohorts
from chartloom.cohorts.stages import get_first_occurrences, find_matching_events
from chartloom.derived.eras import compute_drug_eras
from chartloom.derived.periods import read_observation_periods
from chartloom.runtime.scratch import new_scratch_path, materialize
from chartloom.schemas.concepts import EMERGENCY_VISIT
from chartloom.sources.database import Database
from chartloom.studies import (
    case_series,
    characterisation,
    covariates,
    distributions,
    effect,
    prediction,
    propensity,
    rates,
    treatment,
)


def observation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise observation time, which helps to assess the denominator of any rate."""
    return characterisation.summarise_observation(Database(spark, folder))


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prevalence of each diagnosis family, among all people and among those observed for a year."""
    return characterisation.compute_prevalence(Database(spark, folder))


def concept_hierarchy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count records and people per concept, with and without its descendants."""
    return characterisation.compute_hierarchy_counts(Database(spark, folder))


def approx_persons_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct people per concept family and year, for exploring very large databases."""
    return characterisation.estimate_hierarchy_counts(Database(spark, folder))


def approx_measurement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the distribution of results per test and unit, to expose wrong units and implausible values."""
    return characterisation.summarise_measurements(
        Database(spark, folder)["measurement"]
    )


def population_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count people and person-days under observation by calendar year, gender and age."""
    return characterisation.count_population_by_year(Database(spark, folder))


def characterise_database(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write exact distributions of monthly records, age at first record, durations and concepts per person."""
    profile = distributions.compute_distributions(Database(spark, folder))
    return Database.for_output(spark, output).write("characterisation", profile)


def _compute_diabetes_time_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    cdm = Database(spark, folder)
    onsets = get_first_occurrences(
        find_matching_events(cdm, TYPE2_DIABETES.table, TYPE2_DIABETES.roots)
    )
    return rates.compute_time_at_risk(
        generate_cohorts(cdm, HYPERTENSION_ADULTS, NEW_DRUG_USERS), onsets
    )


def incidence_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute type 2 diabetes incidence per 1,000 person-years for hypertensive adults and for new drug users."""
    return rates.compute_incidence_by_entry_year(
        _compute_diabetes_time_at_risk(spark, folder)
    )


def diabetes_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute type 2 diabetes-free survival curves for hypertensive adults and for new drug users."""
    return rates.compute_survival_curves(_compute_diabetes_time_at_risk(spark, folder))


def outcomes_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Compute length of stay and 30-day readmission rate per provider and care site."""
    return rates.compute_readmissions_by_provider(
        Database(spark, folder)["visit_occurrence"]
    )


def baseline_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort member's diagnoses, ingredients and measurements in the year before entry."""
    cdm = Database(spark, folder)
    return covariates.build_baseline_covariates(
        cdm, generate_cohorts(cdm, *STUDY_COHORTS)
    )


def drug_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of days covered by recorded supply of the study drug in each new user's first year."""
    cdm = Database(spark, folder)
    return treatment.compute_proportion_of_days_covered(
        cdm, generate_cohorts(cdm, NEW_DRUG_USERS), NEW_DRUG_USERS.roots
    )


def treatment_pathways(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members of each study cohort by the sequence of ingredients they start after entry."""
    cdm = Database(spark, folder)
    return treatment.compute_treatment_pathways(
        cdm, generate_cohorts(cdm, *STUDY_COHORTS)
    )


def self_controlled_case_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compare within-person emergency visit rates on and off treatment, for each ingredient."""
    cdm = Database(spark, folder)
    emergency_visits = cdm["visit_occurrence"].where(
        f"visit_concept_id = {EMERGENCY_VISIT}"
    )
    cases = case_series.summarise_case_exposure(
        read_observation_periods(cdm),
        emergency_visits.selectExpr("person_id", "visit_start_date AS day"),
        materialize(compute_drug_eras(cdm["drug_exposure"], cdm), "eras"),
    )
    return case_series.estimate_rate_ratios(cases).withColumnRenamed(
        "concept_id", "ingredient_concept_id"
    )


def propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each untreated hypertensive adult's probability of starting the study drug within 90 days."""
    cdm = Database(spark, folder)
    members = generate_cohorts(cdm, HYPERTENSION_ADULTS)
    return propensity.add_propensity_scores(
        propensity.treatment_choices(cdm, members, NEW_DRUG_USERS.roots)
    )


def predict_diabetes_onset(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each person's risk of a first type 2 diabetes diagnosis within five years."""
    model_folder = model_folder or new_scratch_path(spark, "model")
    return prediction.train(
        Database(spark, folder), prediction.DIABETES_IN_FIVE_YEARS, model_folder
    )


def match_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return new users of the study drug and its comparator, with propensity scores and matched partners."""
    return effect.MatchedStudy(
        Database(spark, folder), effect.THIAZIDE_AND_DIABETES
    ).members()


def matched_effect_estimate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the study drug's crude and matched effects on new-onset diabetes and on negative controls."""
    study = effect.MatchedStudy(Database(spark, folder), effect.THIAZIDE_AND_DIABETES)
    return study.save(Database.for_output(spark, output))


def covariate_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute covariate balance between the two arms of the matched study, before and after matching."""
    return effect.MatchedStudy(
        Database(spark, folder), effect.THIAZIDE_AND_DIABETES
    ).balance()
