"""Validate events against per-concept plausibility rules for gender, unit and value range.

A rule specifies a concept and either a gender, or a unit with an optional range. Every check defined by the
rules produces a result, even if no events match it. Duplicate rules do not inflate counts, and the most
lenient bound applies when several are given.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from chartloom.derived.events import union_events
from chartloom.functions.literals import is_in, stack
from chartloom.operators.frames import exprs, union_all
from chartloom.operators.joins import lookup, prefilter_by_keys
from chartloom.quality.checks import PLAUSIBILITY
from chartloom.quality.dashboard import count_or_report
from chartloom.runtime.concurrency import run_concurrently
from chartloom.schemas.cdm import CORE_EVENT_TABLES, MEASUREMENT
from chartloom.sources.database import Tables
from chartloom.vocabulary.hierarchy import expand_to_ancestors

GENDER = "plausibleGender"
UNIT = "plausibleUnitConceptIds"
LOW = "plausibleValueLow"
HIGH = "plausibleValueHigh"

# Check name -> (category, maximum allowed percentage of violating rows).
KINDS = dict.fromkeys((GENDER, UNIT, LOW, HIGH), (PLAUSIBILITY, 1))

CHECKED_FIELDS = {
    GENDER: "person.gender_concept_id",
    UNIT: "measurement.unit_concept_id",
    LOW: "measurement.value_as_number",
    HIGH: "measurement.value_as_number",
}

CHECK_KEY = ("check_name", "concept_id", "unit_concept_id")


def _number(column: str) -> str:
    return f"nanvl({column}, NULL)"


def get_defined_checks(rules: DataFrame) -> DataFrame:
    """Return the `CHECK_KEY` of every check that `rules` defines. The unit is 0 except for bound checks."""
    bound_columns = {LOW: "value_low", HIGH: "value_high"}
    check_exprs = [
        f"'{GENDER}', 0L, gender_concept_id IS NOT NULL",
        f"'{UNIT}', 0L, unit_concept_id IS NOT NULL",
    ]
    check_exprs += [
        f"'{name}', unit_concept_id, {_number(column)} IS NOT NULL"
        for name, column in bound_columns.items()
    ]
    checks_df = rules.selectExpr(
        "concept_id", stack(check_exprs, "check_name, unit_concept_id, is_defined")
    )
    return (
        checks_df.where("is_defined AND unit_concept_id IS NOT NULL")
        .select(*CHECK_KEY)
        .distinct()
    )


def _count_disallowed_values(
    check_name: str, usage_df: DataFrame, rules: DataFrame, column: str
) -> DataFrame:
    """Given row counts by `concept_id` and `column`, count rows whose value no rule for that concept allows."""
    allowed_df = rules.selectExpr("concept_id", column, "true AS is_named").distinct()
    return (
        usage_df.join(allowed_df, ["concept_id", column], "left")
        .groupBy(
            *exprs(
                f"'{check_name}' AS check_name", "concept_id", "0L AS unit_concept_id"
            )
        )
        .agg(*exprs("sum(if(is_named, 0, count)) AS violating", "sum(count) AS total"))
    )


def _count_gender_violations(cdm: Tables, rules: DataFrame) -> DataFrame:
    """Count gender rule violations. Each rule also applies to all descendants of its concept."""
    roots_df = rules.where("gender_concept_id IS NOT NULL").selectExpr(
        "concept_id AS ancestor_concept_id"
    )
    descendants_df = lookup(
        cdm["concept_ancestor"],
        roots_df.distinct(),
        ["ancestor_concept_id"],
        "left_semi",
    )
    concepts_df = descendants_df.selectExpr(
        "descendant_concept_id AS concept_id"
    ).union(roots_df)
    events_df = prefilter_by_keys(
        union_events(cdm, CORE_EVENT_TABLES).where("concept_id <> 0"),
        concepts_df,
        ["concept_id"],
    )
    genders_df = (
        cdm["person"]
        .where("gender_concept_id <> 0")
        .select("person_id", "gender_concept_id")
    )
    usage_df = (
        events_df.groupBy("person_id", "concept_id")
        .count()
        .join(genders_df.distinct(), "person_id")
        .groupBy("concept_id", "gender_concept_id")
        .agg(*exprs("sum(count) AS count"))
    )
    expanded_df = expand_to_ancestors(usage_df, cdm["concept_ancestor"])
    ancestor_usage_df = expanded_df.selectExpr(
        "family_id AS concept_id", "gender_concept_id", "count"
    )
    return _count_disallowed_values(
        GENDER, ancestor_usage_df, rules, "gender_concept_id"
    )


def _select_measurements(cdm: Tables, *extra_columns: str) -> DataFrame:
    return cdm[MEASUREMENT.name].selectExpr(
        f"{MEASUREMENT.concept} AS concept_id", "unit_concept_id", *extra_columns
    )


def _count_unit_violations(cdm: Tables, rules: DataFrame) -> DataFrame:
    usage_df = (
        _select_measurements(cdm)
        .where("unit_concept_id <> 0")
        .groupBy("concept_id", "unit_concept_id")
        .count()
    )
    return _count_disallowed_values(UNIT, usage_df, rules, "unit_concept_id")


def _count_range_violations(cdm: Tables, rules: DataFrame) -> DataFrame:
    keys = ["concept_id", "unit_concept_id"]
    widest_bounds = exprs(
        f"min({_number('value_low')}) AS low", f"max({_number('value_high')}) AS high"
    )
    values_df = _select_measurements(
        cdm, f"{_number('value_as_number')} AS value"
    ).where("value IS NOT NULL")
    return (
        lookup(values_df, rules.groupBy(keys).agg(*widest_bounds), keys, "inner")
        .groupBy(keys)
        .agg(
            *exprs(
                "count_if(value < low) AS below",
                "count_if(value > high) AS above",
                "count(*) AS total",
            )
        )
        .selectExpr(
            *keys,
            stack([f"'{LOW}', below", f"'{HIGH}', above"], "check_name, violating"),
            "total",
        )
    )


def evaluate_plausibility_rules(cdm: Tables, rules: DataFrame) -> DataFrame:
    """Return `CHECK_KEY`, `violating`, `total` and `error` for each check.

    Gender, unit and range checks run independently, so an error in one group does not stop the others.
    """
    defined_checks_df = get_defined_checks(rules)
    count_fns = {
        (GENDER,): _count_gender_violations,
        (UNIT,): _count_unit_violations,
        (LOW, HIGH): _count_range_violations,
    }

    def run_checks(check_names: tuple[str, ...]) -> DataFrame:
        checks_df = defined_checks_df.where(is_in("check_name", check_names))
        return count_or_report(
            checks_df,
            lambda: checks_df.join(
                count_fns[check_names](cdm, rules), [*CHECK_KEY], "left"
            ).fillna(0),
        )

    return union_all(
        run_concurrently(
            rules.sparkSession, (partial(run_checks, names) for names in count_fns)
        )
    )
