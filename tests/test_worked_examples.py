"""Test report queries against small, hand-computed examples covering both sides of each boundary."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from chartloom.queries import discover_queries
from chartloom.schemas.cdm import CONDITION, DRUG, MEASUREMENT, VISIT
from chartloom.schemas.concepts import (
    FEMALE,
    HYPERTENSION,
    INPATIENT_VISIT,
    TYPE_2_DIABETES,
)
from chartloom.schemas.concepts import HYDROCHLOROTHIAZIDE as THIAZIDE
from tests.clinic import SNOMED, coded, encounter, fact, patient
from tests.research import below, concept, make_database, make_event, period, person
from tests.support import day, collect_sorted


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, rows: collect_sorted(
        discover_queries()[query](spark, make_database(spark, tmp_path, rows).folder)
    )


def test_treatment_switch_starts_1_to_30_days_after_era_end(ask):
    rows = [
        row
        for drug_id in range(1, 7)
        for row in (concept(drug_id, "Drug"), below(drug_id, drug_id))
    ]
    rows += [make_event(DRUG, 1, 1, 0, 10), make_event(DRUG, 1, 6, 20, 15)]
    rows += [
        make_event(DRUG, 1, drug_id, start, 900)
        for drug_id, start in {2: 10, 3: 11, 4: 40, 5: 41}.items()
    ]
    assert ask("treatment_switches", rows) == [(1, 3, 1, 1, 1.0), (1, 4, 1, 1, 30.0)]


def test_readmissions_count_once_per_stay_and_exclude_same_day_transfers(ask):
    stays = [
        (0, 4, 7),
        (4, 6, None),
        (36, 36, 7),
        (36, 36, 7),
        (67, 70, 7),
        (80, 75, 7),
    ]
    rows = [
        make_event(VISIT, 1, INPATIENT_VISIT, start, end, provider_id=provider_id)
        for start, end, provider_id in stays
    ]
    assert ask("outcomes_by_provider", rows) == [
        (0, 0, 1, 1, 1, 1.0, 2.0),
        (0, 7, 4, 1, 0, 0.0, 1.75),
    ]


def test_person_days_count_overlaps_once_and_split_by_calendar_year(ask):
    rows = [
        person(1, 1976),
        person(1, 1976),
        period(1, 360, 366),
        period(1, 364, 369),
        period(1, 50, 40),
    ]
    rows += [person(2, 2016), period(2, 0, 0), person(3, None), period(3, 0, 9)]
    expected = [
        (2015, FEMALE, -1, 1, 1),
        (2015, FEMALE, 30, 1, 5),
        (2016, FEMALE, 40, 1, 5),
    ]
    assert ask("population_profile", rows) == expected


def test_hierarchy_counts_distinct_persons_per_ancestor_for_edge_case_ids(ask):
    rows = [below(1, 2), below(1, 3), below(2, 2), make_event(MEASUREMENT, 5, 0, 0)]
    rows += [
        make_event(CONDITION, person_id, 2, 0)
        for person_id in (-1, 0, 63, 63, 64, 2**62)
    ]
    rows += [make_event(DRUG, person_id, 3, 0) for person_id in (63, 127)]
    assert ask("concept_hierarchy_counts", rows) == [
        (1, 0, 0, 8, 6),
        (2, 6, 5, 6, 5),
        (3, 2, 2, 2, 2),
    ]


def test_prevalence_ignores_unknown_persons_and_requires_continuous_observation(ask):
    rows = [below(1, 2), person(1), person(1), person(2), person(3), person(4)]
    rows += [
        period(1, 0, 365),
        period(2, 0, 364),
        period(2, 365, 500),
        period(3, 0, 900),
        period(9, 0, 900),
    ]
    rows += [make_event(CONDITION, person_id, 2, 0) for person_id in (1, 1, 2, 9)] + [
        make_event(CONDITION, 4, 1, 0)
    ]
    assert ask("condition_prevalence", rows) == [
        (1, 3, 4, 0.75, 1, 2, 0.5),
        (2, 2, 4, 0.5, 1, 2, 0.5),
    ]


def test_incidence_rate_and_survival_curve_use_time_at_risk(ask):
    rows = [concept(HYPERTENSION), concept(TYPE_2_DIABETES)]
    for person_id, (period_end, onset) in enumerate(
        [(900, 400), (900, 500), (500, 501), (700, 700)], start=1
    ):
        rows += [
            person(person_id),
            period(person_id, 0, period_end),
            make_event(CONDITION, person_id, HYPERTENSION, 400),
        ]
        rows += [make_event(CONDITION, person_id, TYPE_2_DIABETES, onset)]
    assert ask("incidence_rates", rows) == [(1, 2016, 3, 2, 500, 1461.0)]
    assert ask("diabetes_free_survival", rows) == [
        (1, 100, 3, 1, 1, pytest.approx(2 / 3)),
        (1, 300, 1, 1, 0, 0),
    ]


def test_incomplete_birth_date_defaults_to_june_first(ask):
    rows = [
        person(1, 2015, month_of_birth=1),
        person(2, 1970, birth_datetime=datetime(2015, 1, 2, 9)),
    ]
    rows += [
        make_event(MEASUREMENT, person_id, 5, start)
        for person_id, start in [(1, 150), (1, 151), (2, 0), (2, 1), (3, 0)]
    ]
    assert ask("events_before_birth", rows) == [
        ("measurement", 1, 1, date(2015, 5, 31), date(2015, 6, 1), True),
        ("measurement", 3, 2, day(0), day(1), False),
    ]


def test_detects_duplicates_with_equal_values_and_visit_person_mismatches(ask):
    rows = [
        make_event(MEASUREMENT, 1, 5, 0, value_as_number=value)
        for value in (None, 1.0, None, 2.0, None)
    ]
    rows += [make_event(VISIT, 1, INPATIENT_VISIT, 0, 0)]
    rows += [
        make_event(DRUG, person_id, 5, 0, visit_occurrence_id=visit_id)
        for person_id, visit_id in [(1, 1), (2, 1), (3, 9)]
    ]
    assert ask("repeated_facts", rows) == [("measurement", 1, 5, day(0), 1, 3)]
    assert ask("facts_in_foreign_visits", rows) == [("drug_exposure", 1, 1, 2, 1)]


RETIRED_FORM = 7
# Person ID -> (birth year, observation period, hypertension diagnoses as (concept ID, day offset)).
PERSON_HISTORIES = {
    1: (1970, (0, 900), [(HYPERTENSION, 365)]),
    2: (1970, (0, 900), [(HYPERTENSION, 364)]),
    3: (1970, (0, 900), [(HYPERTENSION, 364), (HYPERTENSION, 374)]),
    4: (1999, (0, 900), [(HYPERTENSION, 730), (HYPERTENSION, 731)]),
    5: (1970, (365, 730), [(HYPERTENSION, 730)]),
    6: (1998, (364, 365), [(RETIRED_FORM, 500)]),
    7: (None, (0, 900), [(HYPERTENSION, 400)]),
}


def test_index_first_and_filter_first_cohorts_have_different_members(ask):
    rows = [concept(HYPERTENSION), concept(RETIRED_FORM, invalid_reason="D")]
    rows += [
        below(HYPERTENSION, HYPERTENSION),
        below(HYPERTENSION, RETIRED_FORM),
        person(1),
    ]
    for person_id, (birth_year, span, diagnoses) in PERSON_HISTORIES.items():
        rows += [
            person(person_id, birth_year),
            period(person_id, *span),
            *(make_event(CONDITION, person_id, *diagnosis) for diagnosis in diagnoses),
        ]
    assert ask("cohort_index_first", rows) == [
        (1, day(365), 46),
        (2, day(364), 45),
        (3, day(364), 45),
        (6, day(500), 18),
    ]
    assert ask("cohort_order_comparison", rows) == [
        (1, day(365), day(365), "both", 0),
        (2, day(364), None, "neither", None),
        (3, day(364), day(374), "filter_first_only", 10),
        (4, day(730), day(731), "filter_first_only", 1),
        (5, day(730), day(730), "both", 0),
        (7, day(400), None, "neither", None),
    ]


def enrolled_population_rows(*person_ids: int) -> list:
    vocabulary_rows = [
        concept(HYPERTENSION),
        concept(TYPE_2_DIABETES),
        concept(THIAZIDE, "Drug"),
        below(THIAZIDE, THIAZIDE),
    ]
    return vocabulary_rows + [
        row
        for person_id in person_ids
        for row in (person(person_id), period(person_id, 0, 900))
    ]


def test_cohort_overlap_counts_shared_members_as_concurrent_only_if_dates_overlap(ask):
    rows = [*enrolled_population_rows(1, 2, 3, 4, 5), period(3, 1000, 2000)]
    rows += [
        make_event(CONDITION, person_id, HYPERTENSION, 500)
        for person_id in (1, 2, 3, 4, 5)
    ]
    rows += [
        make_event(CONDITION, person_id, TYPE_2_DIABETES, start)
        for person_id, start in enumerate((500, 900, 1400, 499), 1)
    ]
    assert ask("cohort_overlap", rows) == [
        (1, 2, 1, 0, 4, 2, 1, 1, 3),
        (1, 3, 5, 0, 0, 0, 0, 0, 0),
        (2, 3, 4, 0, 0, 0, 0, 0, 0),
    ]


def test_baseline_covariates_use_365_day_lookback_and_latest_non_null_value(ask):
    measurements = [
        (34, 1.0),
        (35, 2.0),
        (390, 3.0),
        (390, 4.0),
        (399, None),
        (400, 5.0),
    ]
    rows = [
        *enrolled_population_rows(1),
        make_event(CONDITION, 1, HYPERTENSION, 400),
        make_event(CONDITION, 1, 0, 399),
    ]
    rows += [
        make_event(MEASUREMENT, 1, 5, start, value_as_number=value)
        for start, value in measurements
    ]
    rows += [
        below(THIAZIDE, 9),
        make_event(DRUG, 1, 9, 35),
        make_event(CONDITION, 1, 6, 34, 399),
    ]
    assert ask("baseline_covariates", rows) == [
        (1, 1, "ingredient", THIAZIDE, 1, 365, None),
        (1, 1, "measurement", 5, 4, 1, 4.0),
    ]


def test_adherence_counts_distinct_covered_days_within_window(ask):
    exposures = [
        (400, 409, 99),
        (405, None, 10),
        (420, None, None),
        (430, None, 0),
        (441, 440, 9),
        (764, 9000, 1),
    ]
    rows = [
        make_event(DRUG, 1, THIAZIDE, start, end, days_supply=days)
        for start, end, days in exposures
    ]
    rows += [
        make_event(DRUG, 1, THIAZIDE, 765),
        make_event(DRUG, 2, THIAZIDE, 891, days_supply=2**31 - 1),
    ]
    rows += [
        make_event(DRUG, 3, THIAZIDE, 900, 899),
        *enrolled_population_rows(1, 2, 3),
    ]
    assert ask("drug_adherence", rows) == [
        (1, day(400), 365, 17, 17 / 365),
        (2, day(891), 10, 10, 1.0),
        (3, day(900), 1, 0, 0.0),
    ]


def test_pathway_orders_ingredients_by_first_start_during_cohort_membership(ask):
    rows = [
        row
        for drug_id in (2, 3, 4, 5, 10)
        for row in (concept(drug_id, "Drug"), below(drug_id, drug_id))
    ]
    rows += [
        *enrolled_population_rows(1, 2),
        *(make_event(CONDITION, person_id, HYPERTENSION, 400) for person_id in (1, 2)),
    ]
    exposures = [
        (10, 400, 400),
        (2, 400, 410),
        (2, 600, 610),
        (3, 399, 420),
        (3, 900, 999),
        (4, 901, 901),
    ]
    rows += [
        *(make_event(DRUG, 1, *exposure) for exposure in exposures),
        make_event(DRUG, 2, 5, 500, 499),
    ]
    assert ask("treatment_pathways", rows) == [
        (1, "", 0, 1, 0.5),
        (1, "2+10>3", 2, 1, 0.5),
    ]


def test_era_merges_exposures_at_most_30_days_apart(ask):
    rows = [concept(1, "Drug", concept_name="one"), below(1, 2)]
    rows += [
        make_event(DRUG, 1, 2, *span) for span in [(0, 10), (40, 50), (81, 81)]
    ] + [make_event(DRUG, 2, 2, 5, 0)]
    assert ask("era_summary", rows) == [(1, "one", 4, 3, 2, 15.0, 50)]


def test_full_year_of_observation_requires_single_365_day_period(ask):
    rows = [
        period(1, 0, 365),
        period(2, 0, 364),
        period(2, 300, 302),
        period(3, 9, 8),
        period(4, 5, 5),
    ]
    assert ask("observation_summary", rows) == [
        (4, 1, 3, pytest.approx(731 / 4 / 365.25), 0, 2)
    ]


def test_used_concept_descriptions_and_hierarchy_are_limited_to_vocabulary_entries(ask):
    def make_ancestor_row(ancestor_id, descendant_id, min_levels):
        table_name, row = below(ancestor_id, descendant_id)
        return table_name, row | {"min_levels_of_separation": min_levels}

    rows = [
        concept(1, concept_name="top", invalid_reason="D"),
        concept(2, concept_name="leaf"),
        concept(3),
    ]
    rows += [
        concept(4, "Drug", None),
        concept(5, "Drug", concept_class_id="Pill", invalid_reason="U"),
    ]
    rows += [
        make_ancestor_row(*relation)
        for relation in [
            (1, 2, 3),
            (2, 2, 0),
            (99, 2, 1),
            (1, 3, 1),
            (1, 0, 1),
            (4, 5, 1),
            (4, 98, 1),
        ]
    ]
    rows += [
        make_event(CONDITION, person_id, concept_id, 0)
        for person_id, concept_id in [(1, 2), (1, 2), (9, 2), (1, 0)]
    ]
    rows += [make_event(DRUG, 1, 5, 0)] * 2
    assert ask("concept_ancestors", rows) == [(2, 1, "top", 3), (2, 2, "leaf", 0)]
    assert ask("concept_descendants", rows) == [(4, 5, None, "U", 1, 2)]
    assert ask("describe_concepts", rows) == [
        ("condition_occurrence", 0, False, None, None, None, 1, 1),
        ("condition_occurrence", 2, True, "leaf", "Condition", "S", 3, 2),
        ("drug_exposure", 5, True, None, "Drug", "S", 2, 1),
    ]


def test_unmapped_values_are_reported_verbatim_with_counts_and_date_range(ask):
    exposures = [
        (1, 0, 5, "x"),
        (1, 0, 9, "x"),
        (2, 0, 7, "x"),
        (2, 0, 7, "X"),
        (3, 0, 1, None),
        (3, 8, 0, "x"),
    ]
    rows = [
        make_event(DRUG, person_id, concept_id, start, drug_source_value=value)
        for person_id, concept_id, start, value in exposures
    ]
    assert ask("unmapped_source_values", rows) == [
        ("drug_exposure", None, 1, 1, day(1), day(1)),
        ("drug_exposure", "X", 1, 1, day(7), day(7)),
        ("drug_exposure", "x", 3, 2, day(5), day(9)),
    ]


def delivered(*resources: dict) -> list:
    numbered_lines = enumerate(map(json.dumps, resources), start=1)
    return [
        (
            "export_lines",
            {"file_path": "e/all.ndjson", "line_no": line_no, "line_text": text},
        )
        for line_no, text in numbered_lines
    ]


def snomed_concept(concept_id: int, code: str, **columns) -> tuple:
    return concept(concept_id, vocabulary_id="SNOMED", concept_code=code, **columns)


def test_cohort_from_source_files_requires_full_year_since_first_event(ask):
    rows = [snomed_concept(HYPERTENSION, "high")]
    rows += delivered(
        *(
            patient(patient_id, birthDate=birth_year)
            for patient_id, birth_year in [
                ("ann", "1998"),
                ("bob", "1998"),
                ("kid", "1999"),
            ]
        ),
        *(
            encounter(patient_id, who=patient_id)
            for patient_id in ("ann", "bob", "kid")
        ),
        fact(
            "Condition", "a", "high", when="2016-01-01", abatementDateTime="2016-02-01"
        ),
        fact("Condition", "b", "high", who="bob", when="2015-12-31"),
        fact("Condition", "k", "high", who="kid", when="2016-12-31"),
    )
    assert ask("cohort_from_source_files", rows) == [
        (1, "ann", date(2016, 1, 1), date(2016, 2, 1))
    ]


def test_suspect_rows_are_traced_to_source_resource_once_per_problem(ask):
    rows = delivered(
        patient("ann"),
        fact(
            "Condition",
            "newborn",
            "any",
            when="1970-01-01",
            abatementDateTime="1970-01-01",
        ),
        fact(
            "Condition",
            "both",
            "any",
            when="1969-12-31",
            abatementDateTime="1969-12-30",
        ),
    )
    assert ask("trace_suspect_rows", rows) == [
        (
            "condition_occurrence",
            2,
            problem,
            "all.ndjson",
            "Condition",
            "both",
            "ann",
            date(1969, 12, 31),
        )
        for problem in ("before_birth_year", "end_before_start")
    ]


def test_reports_code_system_coverage_and_vocabulary_update_remaps_and_conflicts(ask):
    def make_vocab_lines(file_name, *lines):
        numbered_lines = enumerate(["header", *lines], start=1)
        return [
            (
                "vocab_lines",
                {
                    "download_id": 1,
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": text,
                },
            )
            for line_no, text in numbered_lines
        ]

    revised_line = "1\tKnown \tCondition\tSNOMED\tOther\tS\tknown\t20200229\t\t"
    rows = [
        snomed_concept(1, "known", concept_name="Known"),
        snomed_concept(2, "stuck", standard=None),
    ]
    rows += make_vocab_lines(
        "CONCEPT.csv",
        revised_line,
        revised_line,
        "3\tNew\tCondition\tSNOMED\tOther\tS\tnew\t\t\t",
    )
    rows += make_vocab_lines("CONCEPT_RELATIONSHIP.csv", "2\t3\tMaps to\t\t\t")
    rows += delivered(
        *(
            fact("Condition", None, code)
            for code in ("known", "stuck", "new", "new", "Known", None)
        ),
        fact("Condition", None, "", code=coded("known", f"{SNOMED}/")),
        fact("Condition", None, "", code=coded("known", None)),
    )
    assert ask("code_system_coverage", rows) == [
        ("", None, 0, 1, 0, 1, 0),
        (SNOMED, "SNOMED", 2, 7, 2, 4, 2),
    ]
    assert ask("remap_after_top_up", rows) == [
        ("SNOMED", "new", 0, 0, 3, 3, 2),
        ("SNOMED", "stuck", 2, 0, 2, 3, 1),
    ]
    assert ask("vocabulary_conflicts", rows) == [
        (1, 1, "concept_name", "Known", "Known "),
        (1, 1, "valid_start_date", None, "2020-02-29"),
    ]
