"""Medication adherence and treatment pathways for cohort members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.derived.eras import compute_drug_eras
from chartloom.derived.events import select_events
from chartloom.operators.frames import exprs
from chartloom.operators.intervals import collapse_intervals
from chartloom.operators.joins import lookup, prefilter_by_keys
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import DRUG
from chartloom.sources.database import Tables
from chartloom.vocabulary.hierarchy import filter_by_concept_set


def compute_proportion_of_days_covered(
    cdm: Tables, members: DataFrame, root_ids: Sequence[int], days: int = 365
) -> DataFrame:
    """Compute the proportion of days covered (PDC) over each member's first `days` days in a single cohort.

    An exposure covers its start date through its end date, inclusive. With no end date it covers
    `days_supply` days, or one day if that is also null. Each day counts once, so overlapping supply is not
    carried forward.
    """
    window_days = f"least({int(days)}, datediff(cohort_end_date, cohort_start_date) + 1) AS window_days"
    windows = materialize(
        members.selectExpr("subject_id AS person_id", "cohort_start_date", window_days),
        "windows",
    )
    exposures = filter_by_concept_set(
        select_events(cdm, DRUG, "days_supply"), cdm, root_ids
    )
    start_offset = "bigint(datediff(start_date, cohort_start_date))"
    end_offset = f"coalesce(datediff(end_date, cohort_start_date), {start_offset} + coalesce(days_supply, 1) - 1)"
    supply_intervals = (
        lookup(exposures, windows, ["person_id"], "inner")
        .selectExpr(
            "*",
            f"greatest({start_offset}, 0) AS first",
            f"least({end_offset}, window_days - 1) AS last",
        )
        .where("first <= last")
        .selectExpr(
            "person_id",
            "date_add(cohort_start_date, int(first)) AS start_date",
            "date_add(cohort_start_date, int(last)) AS end_date",
        )
    )
    merged_intervals = collapse_intervals(supply_intervals, ["person_id"], 0)
    covered_days = merged_intervals.groupBy("person_id").agg(
        *exprs("int(sum(datediff(end_date, start_date) + 1)) AS covered")
    )
    return windows.join(covered_days, "person_id", "left").selectExpr(
        "person_id AS subject_id",
        "cohort_start_date",
        "window_days",
        "coalesce(covered, 0) AS covered_days",
        "coalesce(covered, 0) / window_days AS share_covered",
    )


def compute_treatment_pathways(cdm: Tables, members: DataFrame) -> DataFrame:
    """Return the count and share of members per cohort and `pathway`. People must enter each cohort only once.

    A pathway lists the ingredients whose drug eras start during cohort membership, ordered by the first such
    start. Steps are separated by '>' and ingredients started on the same day by '+', as in '7>3+9'. Members
    with no such era have an empty pathway.
    """
    member_keys = ("cohort_definition_id", "person_id")
    memberships = materialize(
        members.withColumnRenamed("subject_id", "person_id"), "members"
    )
    eras = compute_drug_eras(
        prefilter_by_keys(cdm[DRUG.name], memberships, ["person_id"]), cdm
    ).where("start_date <= end_date")
    sequences = (
        eras.join(memberships, "person_id")
        .where("start_date BETWEEN cohort_start_date AND cohort_end_date")
        .groupBy(*member_keys, "concept_id")
        .agg(*exprs("min(start_date) AS day"))
        .groupBy(*member_keys, "day")
        .agg(
            *exprs(
                "array_join(CAST(sort_array(collect_list(concept_id)) AS array<string>), '+') AS step"
            )
        )
        .groupBy(*member_keys)
        .agg(*exprs("sort_array(collect_list(struct(day, step))).step AS steps"))
    )
    pathway_cols = exprs(
        "concat_ws('>', steps) AS pathway", "coalesce(array_size(steps), 0) AS n_steps"
    )
    pathway_counts = (
        memberships.join(sequences, list(member_keys), "left")
        .groupBy("cohort_definition_id", *pathway_cols)
        .count()
    )
    cohort_sizes = memberships.groupBy("cohort_definition_id").agg(
        *exprs("count(*) AS members")
    )
    return lookup(
        pathway_counts, cohort_sizes, ["cohort_definition_id"], keys_like=memberships
    ).selectExpr(
        "cohort_definition_id",
        "pathway",
        "n_steps",
        "count AS persons",
        "count / members AS share",
    )
