"""One-to-one propensity score matching and covariate balance diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.functions.literals import literal
from chartloom.operators.frames import exprs, union_all
from chartloom.operators.joins import lookup
from chartloom.operators.numbering import number_rows
from chartloom.runtime.scratch import materialize
from chartloom.studies.covariates import IS_ZERO_IMPUTED

# SQL predicate for each study arm.
ARM_FILTERS = {"treated": "treated", "comparator": "NOT treated"}

# Maximum absolute standardised difference for a covariate to count as balanced.
_BALANCE_THRESHOLD = 0.1

_PHASE_FILTERS = {"before": "true", "after": "is_matched"}


def _match_by_rank(
    candidates: DataFrame, pool_expr: str, order_expr: str, caliper_width: float
) -> DataFrame:
    """Pair equally ranked people from the two arms in each pool, if they are within `caliper_width`.

    Returns (person_id, partner_id) in both directions. Ranks come from one distributed sort, so pools can be any size.
    """
    pooled = candidates.selectExpr(
        "person_id",
        "treated",
        "log_odds",
        f"{pool_expr} AS pool",
        f"{order_expr} AS turn",
    )
    ranked = number_rows(pooled, "position", ["pool", "treated", "turn", "person_id"])
    start_positions = ranked.groupBy("pool", "treated").agg(
        *exprs("min(position) AS first")
    )
    pairs = (
        lookup(ranked, start_positions, ["pool", "treated"], "inner")
        .groupBy(*exprs("pool", "position - first"))
        .agg(
            *exprs(
                "min(person_id) AS a",
                "max(person_id) AS b",
                "max(log_odds) - min(log_odds) AS gap",
            )
        )
        .where(f"a < b AND gap <= {literal(caliper_width)}")
    )
    return materialize(
        pairs.selectExpr("stack(2, a, b, b, a) AS (person_id, partner_id)"), "pairs"
    )


def match_on_score(
    population: DataFrame, caliper: float, exact_match_exprs: Sequence[str] = ()
) -> DataFrame:
    """Match 1:1 across the `treated` arms on `log_odds`, adding `partner_id` and `is_matched`.

    Partners are at most `caliper` standard deviations apart, and no valid pair remains among the unmatched.
    Log odds are bucketed into strata of that width. Within each stratum, people are paired in a deterministic
    pseudo-random order until only one arm remains. Two more passes pair the remainder across alternating
    stratum boundaries, working outwards from each boundary until the next pair exceeds the caliper.

    Before those passes, each SQL expression in `exact_match_exprs` pairs people in a stratum who share its
    value. In small studies this balances the most important covariates better than the score alone.
    """
    caliper_width = caliper * (
        population.selectExpr("stddev_samp(log_odds)").first()[0] or 0.0
    )
    unmatched = population.selectExpr(
        "*", f"floor(log_odds / {literal(caliper_width or 1.0)}) AS stratum"
    )
    pool_exprs = [
        *(f"xxhash64(stratum, {match_expr})" for match_expr in exact_match_exprs),
        "stratum",
    ]
    passes = [(pool_expr, "xxhash64(person_id)") for pool_expr in pool_exprs]
    for shift in (0, 1):
        is_upper_stratum = f"pmod(stratum + {shift}, 2) = 1"
        passes.append(
            (
                f"shiftright(stratum + {shift}, 1)",
                f"if({is_upper_stratum}, log_odds, -log_odds)",
            )
        )
    pair_dfs = []
    for pool_expr, order_expr in passes:
        pair_dfs.append(_match_by_rank(unmatched, pool_expr, order_expr, caliper_width))
        unmatched = unmatched.join(pair_dfs[-1], "person_id", "left_anti")
    with_partners = population.join(union_all(pair_dfs), "person_id", "left")
    return with_partners.selectExpr("*", "partner_id IS NOT NULL AS is_matched")


def _moment_exprs(group: str) -> list[str]:
    """Build SQL for a group's mean, shift from the imputed value `usual`, and variance, from its non-null statistics."""
    observed_fraction = f"try_divide({group}.n, sizes.{group})"
    offset = f"coalesce({group}.mean - usual, 0)"
    return [
        f"if({IS_ZERO_IMPUTED}, {observed_fraction} * {offset}, {group}.mean) AS mean_{group}",
        f"{observed_fraction} * {offset} AS shift_{group}",
        f"{observed_fraction} * (coalesce({group}.variance, 0) + (1 - {observed_fraction}) * power({offset}, 2)) AS variance_{group}",
    ]


def _standardised_difference_expr(phase: str) -> str:
    treated, comparator = (f"{arm}_{phase}" for arm in ARM_FILTERS)
    mean_diff = f"round(shift_{treated} - shift_{comparator}, 12)"
    pooled_sd = f"sqrt((variance_{treated} + variance_{comparator}) / 2)"
    zero_variance_fallback = (
        f"if({mean_diff} = 0, 0D, sign({mean_diff}) * double('infinity'))"
    )
    return f"coalesce(try_divide({mean_diff}, {pooled_sd}), {zero_variance_fallback}) AS difference_{phase}"


def compute_standardised_differences(
    features: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute each feature's per-arm means and standardised difference, before and after matching.

    Means are in the feature's original unit. Flags and counts are averaged over everyone, and other features
    over the `persons` with a known value. Differences always cover everyone, so that a measurement recorded
    for only a few people cannot dominate the report: missing values are imputed with the overall mean, and
    a separate flag captures who was measured.
    """
    group_filters = {
        f"{arm}_{phase}": f"{ARM_FILTERS[arm]} AND {_PHASE_FILTERS[phase]}"
        for phase in _PHASE_FILTERS
        for arm in ARM_FILTERS
    }
    group_sizes_sql = ", ".join(
        f"count_if({predicate}) AS {group}"
        for group, predicate in group_filters.items()
    )
    value_exprs = {
        group: f"if({predicate}, value, NULL)"
        for group, predicate in group_filters.items()
    }
    non_null_stat_exprs = (
        f"struct(count({value}) AS n, avg({value}) AS mean, var_pop({value}) AS variance) AS {group}"
        for group, value in value_exprs.items()
    )
    observed_mean = "if(min(value) = max(value), min(value), avg(value))"
    imputed_value_expr = f"if({IS_ZERO_IMPUTED}, 0, {observed_mean}) AS usual"
    mean_columns = (f"mean_{group}" for group in group_filters)
    return (
        lookup(
            features,
            population.select("person_id", "treated", "is_matched"),
            ["person_id"],
            "inner",
        )
        .groupBy("feature", "kind")
        .agg(*exprs("count(*) AS persons", imputed_value_expr, *non_null_stat_exprs))
        .withColumn(
            "sizes", population.selectExpr(f"struct({group_sizes_sql})").scalar()
        )
        .selectExpr(
            "*", *(moment for group in group_filters for moment in _moment_exprs(group))
        )
        .selectExpr(
            "feature",
            "kind",
            "persons",
            *mean_columns,
            *map(_standardised_difference_expr, _PHASE_FILTERS),
        )
    )


def summarise_balance(differences: DataFrame, population: DataFrame) -> DataFrame:
    """Return one row with the covariate count, plus the max difference and unbalanced count before and after matching.

    In small studies many differences exceed the standard threshold by chance, so a covariate only counts as
    unbalanced if its difference is also more than two standard errors from zero.
    """
    threshold_exprs = []
    metric_exprs = ["count(*) AS covariates"]
    for phase, phase_filter in _PHASE_FILTERS.items():
        variance = " + ".join(
            f"try_divide(1, count_if({arm_filter} AND {phase_filter}))"
            for arm_filter in ARM_FILTERS.values()
        )
        threshold_exprs.append(
            f"greatest({_BALANCE_THRESHOLD}D, 2 * sqrt({variance})) AS {phase}"
        )
        metric_exprs.append(
            f"count_if(abs(difference_{phase}) > limits.{phase}) AS unbalanced_{phase}"
        )
        metric_exprs.append(f"max(abs(difference_{phase})) AS max_difference_{phase}")
    thresholds = population.selectExpr(f"struct({', '.join(threshold_exprs)})")
    return differences.withColumn("limits", thresholds.scalar()).selectExpr(
        *metric_exprs
    )
