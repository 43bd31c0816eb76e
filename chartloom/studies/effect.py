"""Estimate a drug's effect with a new-user, active-comparator cohort study.

People are matched 1:1 on propensity score. Two diagnostics indicate whether the result is reliable:
covariate balance after matching, and negative controls (outcomes the drug should not affect, whose
estimates therefore measure residual bias).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from chartloom.cohorts.stages import filter_by_observation_period
from chartloom.derived.events import select_events
from chartloom.operators.frames import exprs, literal_table, union_all, with_exprs
from chartloom.operators.joins import lookup, prefilter_by_keys
from chartloom.operators.regression import sigmoid_sql
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import CONDITION, DRUG, VISIT
from chartloom.schemas.concepts import (
    COMPARATOR_DRUG,
    FEMALE,
    HYDROCHLOROTHIAZIDE,
    TYPE_2_DIABETES,
)
from chartloom.sources.database import Database, Tables, get_table_or_empty
from chartloom.studies.covariates import (
    build_baseline_features,
    get_events_before_index,
    get_demographics,
)
from chartloom.studies.matching import (
    ARM_FILTERS,
    match_on_score,
    compute_standardised_differences,
    summarise_balance,
)
from chartloom.studies.risk_model import RiskModel
from chartloom.vocabulary.hierarchy import (
    build_concept_sets,
    build_concept_sets_by_root,
)

# Z-scores for the point estimate and the bounds of its 95% confidence interval.
_ESTIMATE_Z_SCORES = {"rate_ratio": 0.0, "ci_low": -1.96, "ci_high": 1.96}

# Groups whose rates are compared: each full arm and its matched subset.
_GROUP_FILTERS = {
    "target": ARM_FILTERS["treated"],
    "comparator": ARM_FILTERS["comparator"],
    "matched_target": f"is_matched AND {ARM_FILTERS['treated']}",
    "matched_comparator": f"is_matched AND {ARM_FILTERS['comparator']}",
}
_LOG_RATIO_VARIANCE = (
    "(try_divide(1, matched_target_cases) + try_divide(1, matched_comparator_cases))"
)

_NUM_FOLDS = 4
# Match within the same sex and age band first.
_MATCHING_STRATA = ("struct(female, age div 10)", "struct(female, age div 30)")
# Clip the log odds so that no score is 0 or 1, even when one arm is nearly empty.
_MAX_LOG_ODDS = 15


@dataclass(frozen=True)
class EffectQuestion:
    """Parameters for estimating the effect of starting `drug` versus `comparator` on the rate of `outcome`.

    Each concept is expanded to a concept set: the concept and its descendants, excluding retired concepts.

    Attributes:
        negative_controls: defaults to the outcomes listed for the drug in the `negative_controls` table.
        prior_days: minimum days of observation required before the first dose.
        caliper: maximum distance within a matched pair, in standard deviations of the propensity log odds.
        penalty: regularisation strength of the propensity model.
    """

    drug: int
    comparator: int
    outcome: int
    negative_controls: tuple[int, ...] | None = None
    prior_days: int = 365
    caliper: float = 0.2
    penalty: float = 30.0


THIAZIDE_AND_DIABETES = EffectQuestion(
    HYDROCHLOROTHIAZIDE, COMPARATOR_DRUG, TYPE_2_DIABETES
)


def _rate_ratio_expr(prefix: str) -> str:
    groups = (f"{prefix}target", f"{prefix}comparator")
    return " / ".join(
        f"try_divide(nullif({group}_cases, 0), {group}_days)" for group in groups
    )


def compare_rates(
    population: DataFrame, onsets: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute persons, cases and days at risk in each arm, and the rate ratio, for each row of `outcomes`.

    Results cover both the full population and the matched subset, the latter with a 95% confidence interval.
    A ratio is null if either arm has no cases. `onsets` holds the first `onset_date` per person and
    `outcome_concept_id`. Time at risk runs from the index date to the end of observation, minus any time after
    an onset. An onset on or before the index date excludes the person, but not their matched partner. Counts
    are computed as group totals minus adjustments, so only people with an onset are joined to the outcomes.
    """
    follow_up_days = "datediff(end_date, index_date)"
    post_onset_days = "datediff(end_date, greatest(onset_date, index_date))"
    total_exprs = []
    adjustment_exprs = []
    output_exprs = []
    for group, predicate in _GROUP_FILTERS.items():
        total_exprs += [
            f"count_if({predicate}) AS {group}_persons",
            f"sum(if({predicate}, {follow_up_days}, 0)) AS {group}_days",
        ]
        adjustment_exprs += [
            f"count_if({predicate} AND onset_date <= index_date) AS {group}_earlier",
            f"count_if({predicate} AND onset_date > index_date) AS {group}_cases",
            f"sum(if({predicate}, {post_onset_days}, 0)) AS {group}_lost",
        ]
        output_exprs += [
            f"totals.{group}_persons - coalesce({group}_earlier, 0) AS {group}_persons",
            f"coalesce({group}_cases, 0) AS {group}_cases",
            f"coalesce(totals.{group}_days, 0) - coalesce({group}_lost, 0) AS {group}_days",
        ]
    observed_onsets = lookup(onsets, population, ["person_id"], "inner").where(
        "onset_date <= end_date"
    )
    output_exprs.insert(
        len(output_exprs) // 2, f"{_rate_ratio_expr('')} AS crude_rate_ratio"
    )
    matched_ratio = _rate_ratio_expr("matched_")
    estimate_exprs = (
        f"{matched_ratio} * exp({z}D * sqrt({_LOG_RATIO_VARIANCE})) AS {name}"
        for name, z in _ESTIMATE_Z_SCORES.items()
    )
    adjustments = observed_onsets.groupBy("outcome_concept_id").agg(
        *exprs(*adjustment_exprs)
    )
    return (
        outcomes.join(adjustments, "outcome_concept_id", "left")
        .withColumn(
            "totals",
            population.selectExpr(f"struct({', '.join(total_exprs)})").scalar(),
        )
        .selectExpr(*outcomes.columns, *output_exprs)
        .selectExpr("*", *estimate_exprs)
    )


def estimate_residual_bias(estimates: DataFrame) -> DataFrame:
    """Return a one-row bias estimate from the negative controls in `compare_rates`, whose true ratio is 1.

    `controls` counts those with a non-null ratio, and `significant` those whose confidence interval excludes 1.
    `log_bias` is the inverse-variance weighted mean of their log ratios. `bias_variance` is the variance of
    that mean plus the between-control variance (the DerSimonian-Laird random-effects estimate).
    """
    excess_heterogeneity = (
        "sum(w * y * y) - power(sum(w * y), 2) / sum(w) - (count(*) - 1)"
    )
    tau_squared = f"if(count(*) > 1, greatest(0, ({excess_heterogeneity}) / (sum(w) - sum(w * w) / sum(w))), 0)"
    controls = estimates.where("negative_control AND rate_ratio IS NOT NULL")
    return controls.selectExpr(
        "*", "ln(rate_ratio) AS y", f"1 / {_LOG_RATIO_VARIANCE} AS w"
    ).selectExpr(
        "count(*) AS controls",
        "count_if(ci_low > 1 OR ci_high < 1) AS significant",
        "sum(w * y) / sum(w) AS log_bias",
        f"{tau_squared} + 1 / sum(w) AS bias_variance",
    )


def calibrate(estimates: DataFrame) -> DataFrame:
    """Add a bias-corrected ratio and widened interval to `compare_rates` output, using `estimate_residual_bias`."""
    standard_error = f"sqrt({_LOG_RATIO_VARIANCE} + bias.bias_variance)"
    calibrated_ratio = "rate_ratio / exp(bias.log_bias)"
    calibrated_exprs = (
        f"{calibrated_ratio} * exp({z}D * {standard_error}) AS calibrated_{name}"
        for name, z in _ESTIMATE_Z_SCORES.items()
    )
    bias = estimate_residual_bias(estimates).selectExpr("struct(*)").scalar()
    return estimates.withColumn("bias", bias).selectExpr(
        *estimates.columns, *calibrated_exprs
    )


class MatchedStudy:
    """A propensity-matched study. Intermediate results are computed lazily and reused across all outcomes."""

    def __init__(self, cdm: Tables, question: EffectQuestion):
        self.cdm = cdm
        self.question = question
        self._spark = cdm["person"].sparkSession

    @cached_property
    def outcomes(self) -> DataFrame:
        """Deduplicated (outcome_concept_id, negative_control) rows for the outcome and its negative controls."""
        question = self.question
        id_rows = zip((question.outcome, *(question.negative_controls or ())))
        outcome_ids = literal_table(
            self._spark, id_rows, {"outcome_concept_id": "bigint"}
        )
        if question.negative_controls is None:
            default_controls = get_table_or_empty(
                self._spark, self.cdm, "negative_controls"
            )
            outcome_ids = outcome_ids.union(
                default_controls.where(f"drug_concept_id = {question.drug}")
                .select(outcome_ids.columns)
                .dropna()
            )
        is_control = f"outcome_concept_id <> {question.outcome} AS negative_control"
        return materialize(
            outcome_ids.distinct().selectExpr("*", is_control), "outcomes"
        )

    def _starters(self) -> DataFrame:
        """Return each person's first-ever dose of either drug, if under observation. Same-day starts of both are excluded."""
        drug_concept_sets = build_concept_sets(
            self.cdm, {1: [self.question.drug], 0: [self.question.comparator]}
        )
        first_dose_aggs = exprs(
            "min(start_date) AS start_date",
            "min(start_date) FILTER (WHERE codeset_id = 1) AS of_drug",
            "min(start_date) FILTER (WHERE codeset_id = 0) AS of_comparator",
        )
        initiators = (
            lookup(
                select_events(self.cdm, DRUG),
                drug_concept_sets,
                ["concept_id"],
                "inner",
            )
            .groupBy("person_id")
            .agg(*first_dose_aggs)
            .where("of_drug IS DISTINCT FROM of_comparator")
            .selectExpr("person_id", "start_date", "of_drug <=> start_date AS treated")
        )
        observed = filter_by_observation_period(
            initiators, self.cdm, self.question.prior_days
        )
        return observed.withColumnsRenamed(
            {"start_date": "index_date", "op_end_date": "end_date"}
        )

    @cached_property
    def new_users(self) -> DataFrame:
        """New users with a known year of birth, with `age`, `female` and `prior_visits` added."""
        with_birth_year = (
            self._starters()
            .join(get_demographics(self.cdm), "person_id")
            .where("year_of_birth IS NOT NULL")
        )
        initiators = materialize(with_birth_year, "starters")
        prior_visits = get_events_before_index(
            select_events(self.cdm, VISIT), initiators.select("person_id", "index_date")
        )
        with_covariates = initiators.join(
            prior_visits.groupBy("person_id").count(), "person_id", "left"
        ).selectExpr(
            "* EXCEPT (year_of_birth, gender_concept_id, count)",
            "year(index_date) - year_of_birth AS age",
            f"gender_concept_id <=> {FEMALE} AS female",
            "coalesce(count, 0) AS prior_visits",
        )
        return materialize(with_covariates, "new-users")

    @cached_property
    def features(self) -> DataFrame:
        return materialize(
            build_baseline_features(self.cdm, self.new_users), "features"
        )

    def _scores_of(self, features: DataFrame, fold: int) -> DataFrame:
        in_fold = f"pmod(hash(person_id), {_NUM_FOLDS}) = {fold}"
        labels = self.new_users.where(f"NOT {in_fold}").selectExpr(
            "person_id", "treated AS label"
        )
        model = RiskModel.fit(features, labels, self.question.penalty)
        return model.score(features.where(in_fold), self.new_users.where(in_fold))

    @cached_property
    def people(self) -> DataFrame:
        """New users with their propensity `log_odds` and matched partner, if any.

        Scores are computed out of fold. With thousands of rare covariates the model overfits to treatment,
        and matching on in-sample scores would unbalance the common covariates in the opposite direction.
        Log odds are rounded to keep the pairs deterministic, as their last digits depend on summation order.
        """
        fold_tasks = [
            partial(self._scores_of, self.features, fold) for fold in range(_NUM_FOLDS)
        ]
        rounded_log_odds = (
            f"round(greatest(-{_MAX_LOG_ODDS}, least({_MAX_LOG_ODDS}, log_odds)), 4)"
        )
        scored = with_exprs(
            union_all(run_concurrently(self._spark, fold_tasks)).drop("risk"),
            log_odds=rounded_log_odds,
        )
        return materialize(
            match_on_score(
                materialize(scored, "scored"), self.question.caliper, _MATCHING_STRATA
            ),
            "matched",
        )

    def members(self) -> DataFrame:
        """Return the study population as a cohort, with arm, main covariates, score and matched partner."""
        return self.people.selectExpr(
            "person_id AS subject_id",
            "if(treated, 'target', 'comparator') AS arm",
            "index_date AS cohort_start_date",
            "end_date AS cohort_end_date",
            "age",
            "female",
            "prior_visits",
            f"{sigmoid_sql('log_odds')} AS score",
            "partner_id",
        )

    def balance(self) -> DataFrame:
        """Run `compute_standardised_differences` on every covariate present among the new users."""
        return compute_standardised_differences(self.features, self.people)

    def _onsets(self) -> DataFrame:
        """Return each new user's first onset date for the outcome and for each negative control."""
        concept_sets = build_concept_sets_by_root(
            self.cdm, self.outcomes.selectExpr("outcome_concept_id AS root")
        )
        diagnoses = prefilter_by_keys(
            select_events(self.cdm, CONDITION), self.new_users, ["person_id"]
        )
        by_person_outcome = lookup(
            diagnoses, concept_sets, ["concept_id"], "inner"
        ).groupBy("person_id", "root")
        return by_person_outcome.agg({"start_date": "min"}).toDF(
            "person_id", "outcome_concept_id", "onset_date"
        )

    def estimates(self) -> DataFrame:
        """Run `compare_rates` for the outcome and for each negative control."""
        return compare_rates(self.people, self._onsets(), self.outcomes)

    def save(self, results: Database) -> DataFrame:
        """Write the study's result tables and return its `estimates`.

        The tables are `matched_members`, `covariate_balance`, `effect_estimates` (including calibrated
        ratios) and `study_diagnostics`, a one-row summary of covariate balance and residual bias.
        """
        estimates = materialize(self.estimates(), "estimates")
        tables = {
            "matched_members": self.members(),
            "effect_estimates": calibrate(estimates),
        }
        results.write_all(tables | {"covariate_balance": self.balance})
        bias = estimate_residual_bias(estimates).selectExpr("struct(*)").scalar()
        summary = summarise_balance(results["covariate_balance"], self.people)
        results.write(
            "study_diagnostics",
            summary.withColumn("b", bias).select(*summary.columns, "b.*"),
        )
        return estimates
