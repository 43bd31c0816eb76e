"""Generate cohorts from their definitions and compare them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from chartloom.cohorts import inclusion, stages
from chartloom.cohorts.definitions import Cohort
from chartloom.derived.events import select_events
from chartloom.derived.periods import read_observation_periods
from chartloom.functions.literals import is_in
from chartloom.operators.frames import exprs, literal_table, union_all
from chartloom.operators.intervals import collapse_intervals
from chartloom.operators.joins import lookup
from chartloom.sources.database import Tables

SPAN_COLUMNS = (
    "person_id AS subject_id",
    "start_date AS cohort_start_date",
    "end_date AS cohort_end_date",
)


def find_entry_events(cdm: Tables, cohort: Cohort) -> DataFrame:
    """Return (person_id, start_date, events, op_end_date, rule_mask) for the qualifying entry events.

    Events that differ only by ID are aggregated early, so duplicates and persons with very many events
    do not skew later stages. `end_date` is included only if `cohort.ends_with_event` is set.
    """
    events = stages.find_matching_events(cdm, cohort.table, cohort.roots)
    if cohort.first_ever_only:
        events = stages.get_first_occurrences(events)
    date_columns = (
        ("start_date", "end_date") if cohort.ends_with_event else ("start_date",)
    )
    daily_events = events.groupBy("person_id", *date_columns).agg(
        *exprs("count(*) AS events")
    )
    if cohort.min_age is not None:
        daily_events = stages.filter_by_min_age(
            daily_events, cdm["person"], cohort.min_age
        )
    observed_events = stages.filter_by_observation_period(
        daily_events, cdm, cohort.prior_days, cohort.post_days
    )
    return inclusion.with_rule_masks(observed_events, cdm, cohort.rules)


def build_included_spans(entries: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the `find_entry_events` rows that satisfy every rule, with the cohort exit date as `end_date`."""
    return stages.with_exit_date(
        entries.where(f"rule_mask = {inclusion.all_rules_mask(len(cohort.rules))}")
    )


def build_cohort_table(entries: DataFrame, cohort: Cohort) -> DataFrame:
    """Build `cohort` table rows from the output of `find_entry_events`."""
    spans = build_included_spans(entries, cohort)
    if cohort.enters_once:
        cohort_spans = stages.get_first_entries(spans)
    else:
        cohort_spans = collapse_intervals(spans, ["person_id"], cohort.pad_days)
    return cohort_spans.selectExpr(
        f"{cohort.cohort_id} AS cohort_definition_id", *SPAN_COLUMNS
    )


def generate_cohorts(cdm: Tables, *cohorts: Cohort) -> DataFrame:
    """Return (cohort_definition_id, subject_id, cohort_start_date, cohort_end_date) for the given cohorts."""
    return union_all(
        build_cohort_table(find_entry_events(cdm, cohort), cohort) for cohort in cohorts
    )


def generate_index_first_cohort(cdm: Tables, cohort: Cohort) -> DataFrame:
    """Generate a simplified cohort: index on the earliest event, then filter by age and observation length.

    Accepts deprecated concepts, and any observation period that crosses a calendar year boundary,
    whether or not it contains the event.
    """
    concepts = cdm["concept_ancestor"].where(is_in("ancestor_concept_id", cohort.roots))
    concepts = concepts.selectExpr("descendant_concept_id AS concept_id")
    observed_ids = (
        read_observation_periods(cdm)
        .where("year(end_date) > year(start_date)")
        .select("person_id")
        .distinct()
    )
    return (
        stages.get_first_occurrences(
            lookup(
                select_events(cdm, cohort.table), concepts, ["concept_id"], "left_semi"
            )
        )
        .join(
            cdm["person"].select("person_id", "year_of_birth").distinct(), "person_id"
        )
        .join(observed_ids, "person_id", "left_semi")
        .selectExpr(
            "person_id AS subject_id",
            "start_date AS index_date",
            "year(start_date) - year_of_birth AS age_at_index",
        )
        .where(f"age_at_index >= {cohort.min_age or 0}")
    )


def compare_criteria_order(cdm: Tables, cohort: Cohort) -> DataFrame:
    """Compare cohort membership when the criteria are applied before versus after selecting the first event.

    Returns one row per person with a matching event. `membership` is 'both' if the person qualifies in either
    order, 'filter_first_only' if their first event fails but a later one qualifies, and 'neither' otherwise.
    """
    first_events = stages.get_first_occurrences(
        stages.find_matching_events(cdm, cohort.table, cohort.roots)
    )
    members = generate_cohorts(cdm, cohort).selectExpr(
        "subject_id", "cohort_start_date AS first_qualifying_date"
    )
    shift_days = "datediff(first_qualifying_date, first_diagnosis_date)"
    membership = f"""CASE
        WHEN {shift_days} = 0 THEN 'both'
        WHEN {shift_days} > 0 THEN 'filter_first_only'
        ELSE 'neither' END"""
    return (
        first_events.selectExpr(
            "person_id AS subject_id", "start_date AS first_diagnosis_date"
        )
        .join(members, "subject_id", "left")
        .selectExpr("*", f"{membership} AS membership", f"{shift_days} AS shift_days")
    )


def summarise_cohorts(cohort_df: DataFrame, cohort_ids: Sequence[int]) -> DataFrame:
    """Return entry and subject counts, total days and the entry date range per cohort, including empty cohorts."""
    placeholders = literal_table(
        cohort_df.sparkSession, zip(cohort_ids), {"cohort_definition_id": "int"}
    )
    return (
        union_all(
            [cohort_df.where(is_in("cohort_definition_id", cohort_ids)), placeholders]
        )
        .groupBy("cohort_definition_id")
        .agg(
            *exprs(
                "count(subject_id) AS entries",
                "count(DISTINCT subject_id) AS subjects",
                "coalesce(sum(datediff(cohort_end_date, cohort_start_date)), 0) AS total_days",
                "min(cohort_start_date) AS first_start",
                "max(cohort_start_date) AS last_start",
            )
        )
    )


def compute_cohort_overlaps(
    cohort_df: DataFrame, cohort_ids: Sequence[int]
) -> DataFrame:
    """Count subjects by overlap and entry order for each cohort pair. Assumes one entry per subject and cohort."""
    subjects = cohort_df.groupBy("subject_id").agg(
        *exprs(
            *(
                f"min(if(cohort_definition_id = {cohort_id}, cohort_{bound}_date, NULL)) AS {bound}_{cohort_id}"
                for cohort_id in cohort_ids
                for bound in ("start", "end")
            )
        )
    )

    def build_overlap_expr(a: int, b: int) -> str:
        return f"""struct(
            {a} AS cohort_a,
            {b} AS cohort_b,
            count_if(start_{a} IS NOT NULL AND start_{b} IS NULL) AS only_a,
            count_if(start_{a} IS NULL AND start_{b} IS NOT NULL) AS only_b,
            count(start_{a}, start_{b}) AS in_both,
            count_if(start_{a} < start_{b}) AS a_first,
            count_if(start_{a} = start_{b}) AS same_day,
            count_if(start_{a} > start_{b}) AS b_first,
            count_if(start_{a} <= end_{b} AND start_{b} <= end_{a}) AS concurrent)"""

    overlap_exprs = ", ".join(
        build_overlap_expr(a, b) for a, b in combinations(sorted(cohort_ids), 2)
    )
    return subjects.selectExpr(f"array({overlap_exprs}) AS comparisons").selectExpr(
        "inline(comparisons)"
    )
