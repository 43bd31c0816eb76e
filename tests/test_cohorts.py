"""Tests for cohort criteria boundary conditions and writes to the cohort table."""

from __future__ import annotations

from dataclasses import replace

import pytest

from chartloom.cli import main
from chartloom.cohorts import inclusion
from chartloom.cohorts.definitions import (
    HYPERTENSION_ADULTS,
    NEW_DRUG_USERS,
    SCREENED_HYPERTENSION,
)
from chartloom.cohorts.generate import find_entry_events, generate_cohorts
from chartloom.plans.cohorts import read_results, write_cohorts
from chartloom.schemas.cdm import CONDITION, DRUG, MEASUREMENT
from chartloom.schemas.concepts import (
    HYDROCHLOROTHIAZIDE,
    HYPERTENSION,
    TYPE_2_DIABETES,
)
from chartloom.sources.database import Database
from tests.research import below, concept, make_database, make_event, period, person
from tests.support import day, table, collect_sorted

SUBTYPE = 11


def make_diagnosis(person_id, start):
    return make_event(CONDITION, person_id, SUBTYPE, start)


def dose(person_id, start, end=None, **columns):
    return make_event(DRUG, person_id, HYDROCHLOROTHIAZIDE, start, end, **columns)


@pytest.fixture(scope="module")
def cdm(spark, tmp_path_factory):
    rows = [
        *map(concept, (HYPERTENSION, SUBTYPE, TYPE_2_DIABETES, HYDROCHLOROTHIAZIDE))
    ]
    rows += [below(HYPERTENSION, SUBTYPE)]
    # Person 1: diagnosed a day too early, twice on the first eligible day, and 180 days after a measurement.
    rows += [
        person(1),
        person(1),
        period(1, 0, 900),
        *(make_diagnosis(1, d) for d in (364, 365, 365, 700)),
    ]
    rows += [
        make_event(MEASUREMENT, 1, 5, 520),
        make_event(CONDITION, 1, TYPE_2_DIABETES, 701),
    ]
    rows += [dose(1, 100), dose(1, 400)]
    # Person 2: the year they turn 18 starts on the last day of their observation period.
    rows += [
        person(2, 1998),
        period(2, -400, 365),
        make_diagnosis(2, 364),
        make_diagnosis(2, 365),
    ]
    # Person 3: overlapping observation periods, and drug exposures covering every end date case.
    rows += [
        person(3),
        period(3, 0, 900),
        period(3, 10, 600),
        period(3, 300, 500),
        make_diagnosis(3, 400),
    ]
    rows += [
        dose(3, 400, 410),
        dose(3, 411, days_supply=9),
        dose(3, 420),
        dose(3, 550, 1),
    ]
    # Person 4: observation periods that would only be long enough if merged.
    rows += [
        person(4),
        period(4, 0, 300),
        period(4, 301, 900),
        period(4, 900, 0),
        make_diagnosis(4, 400),
    ]
    # Person 5: unknown age, with both diagnoses on the same day.
    rows += [
        person(5, None),
        period(5, 0, 900),
        make_diagnosis(5, 400),
        make_event(CONDITION, 5, TYPE_2_DIABETES, 400),
    ]
    return make_database(spark, tmp_path_factory.mktemp("cdm"), rows)


def spans(cdm, cohort):
    return [
        (subject_id, (start - day(0)).days, (end - day(0)).days)
        for _, subject_id, start, end in collect_sorted(generate_cohorts(cdm, cohort))
    ]


def test_enters_at_first_qualifying_event_and_exits_at_earliest_period_end(cdm):
    assert spans(cdm, HYPERTENSION_ADULTS) == [
        (1, 365, 900),
        (2, 365, 365),
        (3, 400, 600),
    ]


def test_post_days_requires_observation_after_event(cdm):
    assert spans(cdm, replace(HYPERTENSION_ADULTS, post_days=500)) == [
        (1, 365, 900),
        (3, 400, 900),
    ]


def test_excludes_new_user_when_first_exposure_does_not_qualify(cdm):
    assert spans(cdm, NEW_DRUG_USERS) == [(3, 400, 600)]


@pytest.mark.parametrize(
    ("pad", "merged"), [(0, [(3, 400, 410), (3, 411, 421)]), (1, [(3, 400, 421)])]
)
def test_adjacent_spans_merge_only_with_padding(cdm, pad, merged):
    recurring_cohort = replace(
        NEW_DRUG_USERS,
        first_ever_only=False,
        enters_once=False,
        ends_with_event=True,
        pad_days=pad,
    )
    assert spans(cdm, recurring_cohort) == [(1, 400, 401), *merged, (3, 550, 600)]


def test_ranking_assigns_event_ids_rule_masks_and_one_best_event_per_person(cdm):
    events = inclusion.explode_entry_events(
        inclusion.rank_entry_events(find_entry_events(cdm, SCREENED_HYPERTENSION))
    )
    assert collect_sorted(events, "person_id", "event_id", "rule_mask", "is_best") == [
        (1, 1, 0b011, False),
        (1, 2, 0b011, False),
        (1, 3, 0b111, True),
        (2, 1, 0b010, False),
        (2, 2, 0b011, True),
        (3, 1, 0b011, True),
        (5, 1, 0b000, True),
    ]


def test_accepts_callables_as_inclusion_rules_up_to_limit(cdm):
    cohort = replace(
        HYPERTENSION_ADULTS,
        rules=(lambda entries, _: entries.where("month(start_date) > 1"),),
    )
    assert spans(cdm, cohort) == [(1, 700, 900), (3, 400, 600)]
    with pytest.raises(ValueError, match="at most 63"):
        generate_cohorts(cdm, replace(cohort, rules=cohort.rules * 64))


def test_regenerated_cohort_overwrites_only_its_partition_even_when_empty(
    spark, cdm, tmp_path
):
    results = Database(spark, tmp_path)
    results.write("cohort", table(spark, "cohort", []))
    cohort_args = [
        "--cohorts",
        "hypertension_adults",
        "new_drug_users",
        "screened_hypertension",
    ]
    assert (
        main(
            ["cohorts", "--cdm", cdm.folder, "--results", results.folder, *cohort_args],
            spark,
        )
        == 0
    )

    empty_cohort = replace(HYPERTENSION_ADULTS, rules=(inclusion.minimum_age(200),))
    sizes = write_cohorts(cdm, results, [empty_cohort, NEW_DRUG_USERS])
    assert collect_sorted(sizes) == [
        (1, 0, 0, 0, None, None),
        (3, 1, 1, 200, day(400), day(400)),
    ]
    assert collect_sorted(results["cohort"], "cohort_definition_id", "subject_id") == [
        (3, 3),
        (4, 1),
    ]
    assert collect_sorted(read_results(results, "cohort_summary_stats")) == [
        (1, 0, 5, 0),
        (1, 1, 3, 0),
        (4, 0, 7, 1),
        (4, 1, 4, 1),
    ]


def test_rejects_unpartitioned_cohort_table_to_avoid_duplicates(spark, cdm, tmp_path):
    results = Database(spark, tmp_path)
    results.write(
        "cohort", table(spark, "cohort", [{"cohort_definition_id": 3, "subject_id": 3}])
    )
    with pytest.raises(ValueError, match="not split by cohort"):
        write_cohorts(cdm, results, [NEW_DRUG_USERS])
