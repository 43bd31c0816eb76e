"""Test that every data quality check passes on valid tables and detects injected violations."""

from __future__ import annotations

import csv
import json
import math
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from chartloom.cli import main
from chartloom.quality import builtin, catalogue, dashboard, offenders, queries
from chartloom.quality.checks import PLAUSIBILITY, Check, RowTest
from chartloom.schemas.cdm import (
    CONDITION,
    DRUG,
    MEASUREMENT,
    OBSERVATION,
    PROCEDURE,
    VISIT,
)
from chartloom.schemas.concepts import EHR_RECORD, FEMALE, MALE, OUTPATIENT_VISIT
from chartloom.sources.database import Database
from tests.research import below, concept, make_database, make_event, period, person
from tests.support import day, collect_sorted

TODAY = date(2026, 2, 1)
DISEASE, PILL, TEST, FINDING, SURGERY, RETIRED, TABLET, GRAM, OUNCE = range(1, 10)
UNKNOWN_ID = 99


def era_row(domain, person_id, concept_id, start, end):
    dates = {f"{domain}_era_start_date": day(start), f"{domain}_era_end_date": day(end)}
    return f"{domain}_era", {
        "person_id": person_id,
        f"{domain}_concept_id": concept_id,
        **dates,
    }


def enrolled_person_rows(person_id, birth_year=1970, **columns):
    provenance_row = ("etl_provenance", {"cdm_table": "person", "cdm_pk": person_id})
    return [
        person(person_id, birth_year, **columns),
        period(person_id, 0, 100),
        provenance_row,
    ]


VALID_ROWS = [
    *map(
        concept,
        (DISEASE, PILL, TEST, FINDING, SURGERY),
        ("Condition", "Drug", "Measurement", "Observation", "Procedure"),
    ),
    *map(
        concept,
        (FEMALE, EHR_RECORD, OUTPATIENT_VISIT, GRAM, OUNCE),
        ("Gender", "Type Concept", "Visit", "Unit", "Unit"),
    ),
    concept(0, "Metadata", None),
    concept(RETIRED, standard=None),
    concept(TABLET, "Drug", concept_class_id="Clinical Drug"),
    below(DISEASE, DISEASE),
    *enrolled_person_rows(
        1,
        1906,
        month_of_birth=12,
        day_of_birth=31,
        birth_datetime=datetime(1906, 12, 31),
    ),
    make_event(VISIT, 1, OUTPATIENT_VISIT, 0, 0),
    make_event(
        CONDITION,
        1,
        DISEASE,
        100,
        visit_occurrence_id=1,
        condition_source_concept_id=RETIRED,
    ),
    make_event(CONDITION, 1, 0, 0, condition_source_value="local"),
    make_event(DRUG, 1, PILL, 0, 0),
    make_event(MEASUREMENT, 1, 12345, 0),
    *(
        make_event(MEASUREMENT, 1, TEST, 0, unit_concept_id=unit)
        for unit in (GRAM, GRAM, OUNCE)
    ),
    make_event(OBSERVATION, 1, FINDING, 0),
    make_event(PROCEDURE, 1, SURGERY, 0),
    era_row("drug", 1, PILL, 0, 10),
    era_row("drug", 1, PILL, 11, 20),
    era_row("condition", 1, DISEASE, 0, 0),
]

# Maps each check to its violating rows and its expected violation count when all violations are injected.
VIOLATIONS_BY_CHECK = {
    "person_id_unique": (
        [*enrolled_person_rows(2, 2016), person(2, 2016), person(2, 2016)],
        1,
    ),
    "condition_start_after_birth": ([make_event(CONDITION, 2, DISEASE, 0)], 3),
    "gender_concept_id_valid": (enrolled_person_rows(3, gender_concept_id=777), 1),
    "gender_concept_in_gender_domain": (
        enrolled_person_rows(4, gender_concept_id=DISEASE),
        1,
    ),
    "year_of_birth_present": (enrolled_person_rows(5, None), 1),
    "year_of_birth_plausible": (
        [*enrolled_person_rows(6, 1905), *enrolled_person_rows(7, 2027)],
        2,
    ),
    "month_of_birth_plausible": (enrolled_person_rows(8, month_of_birth=13), 1),
    "day_of_birth_plausible": (enrolled_person_rows(9, day_of_birth=0), 1),
    "birth_datetime_matches_birth_date_parts": (
        enrolled_person_rows(10, birth_datetime=datetime(1970, 1, 1)),
        1,
    ),
    "every_person_has_observation_period": (enrolled_person_rows(11)[::2], 1),
    "every_person_has_provenance": (
        [
            *enrolled_person_rows(12)[:2],
            ("etl_provenance", {"cdm_table": "provider", "cdm_pk": 12}),
        ],
        1,
    ),
    "condition_person_fk": ([make_event(CONDITION, UNKNOWN_ID, DISEASE, 0)], 1),
    "measurement_person_fk": ([make_event(MEASUREMENT, UNKNOWN_ID, TEST, 0)] * 2, 2),
    "drug_person_fk": ([make_event(DRUG, UNKNOWN_ID, PILL, 0)], 1),
    "procedure_person_fk": ([make_event(PROCEDURE, UNKNOWN_ID, SURGERY, 0)], 1),
    "era_person_fk": (
        [
            era_row("drug", UNKNOWN_ID, PILL, 0, 0),
            era_row("condition", UNKNOWN_ID, DISEASE, 0, 0),
        ],
        2,
    ),
    "visit_fk_resolves": (
        [make_event(MEASUREMENT, 1, TEST, 0, visit_occurrence_id=55)],
        1,
    ),
    "visit_fk_resolves_conditions": (
        [make_event(CONDITION, 1, DISEASE, 0, visit_occurrence_id=55)],
        1,
    ),
    "condition_concept_is_standard": ([make_event(CONDITION, 1, RETIRED, 0)], 1),
    "observation_concept_in_observation_domain": (
        [make_event(OBSERVATION, 1, RETIRED, 0)],
        1,
    ),
    "all_event_concepts_are_standard": ([], 2),
    "all_type_concepts_are_standard": (
        [make_event(PROCEDURE, 1, SURGERY, 0, procedure_type_concept_id=0)],
        1,
    ),
    "condition_concept_in_condition_domain": ([make_event(CONDITION, 1, PILL, 0)], 1),
    "measurement_concept_in_measurement_domain": (
        [make_event(MEASUREMENT, 1, PILL, 0)],
        1,
    ),
    "drug_concept_in_drug_domain": ([make_event(DRUG, 1, TEST, 0)], 1),
    "procedure_concept_in_procedure_domain": ([make_event(PROCEDURE, 1, TEST, 0)], 1),
    "condition_end_after_start": ([make_event(CONDITION, 1, DISEASE, 5, 4)], 1),
    "visit_end_after_start": ([make_event(VISIT, 1, OUTPATIENT_VISIT, 5, 4)], 1),
    "drug_end_not_before_start": ([make_event(DRUG, 1, PILL, 5, 4)], 1),
    "procedure_end_not_before_start": ([make_event(PROCEDURE, 1, SURGERY, 5, 4)], 1),
    "observation_period_end_after_start": ([period(3, 60, 40)], 1),
    "events_within_observation_period": (
        [period(3, 101, 200), make_event(CONDITION, 3, DISEASE, 50)],
        2,
    ),
    "drug_era_end_after_start": ([era_row("drug", 1, PILL, 90, 80)], 1),
    "condition_era_end_after_start": ([era_row("condition", 1, DISEASE, 90, 80)], 1),
    "drug_era_concept_is_ingredient": ([era_row("drug", 1, TABLET, 0, 10)], 1),
    "eras_do_not_overlap": ([era_row("drug", 1, PILL, 10, 11)], 2),
}


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    return make_database(spark, tmp_path_factory.mktemp("sound"), VALID_ROWS)


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    injected_rows = [row for rows, _ in VIOLATIONS_BY_CHECK.values() for row in rows]
    return make_database(
        spark, tmp_path_factory.mktemp("faulty"), VALID_ROWS + injected_rows
    )


def violations(cdm):
    return dict(
        collect_sorted(
            builtin.violations(cdm.spark, cdm, builtin.all_checks(cdm, TODAY)),
            "check_name",
            "violations",
        )
    )


def test_valid_tables_pass_all_36_checks(sound):
    assert len(VIOLATIONS_BY_CHECK) == 36
    assert violations(sound) == dict.fromkeys(VIOLATIONS_BY_CHECK, 0)


def test_every_check_reports_expected_violation_count(faulty):
    assert violations(faulty) == {
        name: count for name, (_, count) in VIOLATIONS_BY_CHECK.items()
    }


def test_evaluate_reports_check_errors_and_passes_at_exact_tolerance(spark, sound):
    tests = {
        "at tolerance": RowTest("measurement", "measurement_id = 1"),
        "over tolerance": RowTest("measurement", "measurement_id <= 2"),
        "nothing to assess": RowTest("measurement", "true", among="false"),
        "no column": RowTest("measurement", "no_such_column = 1"),
        "no table": RowTest("specimen", "true"),
        "fails on a row": RowTest("person", "assert_true(person_id = 0) IS NULL"),
    }
    checks = [Check(name, PLAUSIBILITY, (test,)) for name, test in tests.items()]
    overrides = [
        dashboard.ThresholdOverride(name, "One in four is usual here", tolerance_pct=25)
        for name in tests
    ]
    results_df = dashboard.evaluate(spark, sound, checks, overrides)
    assert collect_sorted(
        results_df.selectExpr(
            "check_name", "pct", "failed", "error IS NOT NULL AS errored"
        )
    ) == [
        ("at tolerance", 25.0, False, False),
        ("fails on a row", None, False, True),
        ("no column", None, False, True),
        ("no table", None, False, True),
        ("nothing to assess", 0.0, False, False),
        ("over tolerance", 50.0, True, False),
    ]
    assert collect_sorted(dashboard.summarise_results(results_df)) == [
        ("category", PLAUSIBILITY, 1),
        ("check", "over tolerance", 1),
        ("total", "errored", 3),
        ("total", "failed", 1),
        ("total", "passed", 2),
    ]


def test_dashboard_command_applies_overrides_and_saves_reasons(spark, sound, tmp_path):
    overrides_path = tmp_path / "overrides.csv"
    overrides_path.write_text(
        "check_name,field,tolerance_pct,bound,reason\n"
        'standardConceptRecordCompleteness,,100,,"Race, for one, is not coded"\n'
        "plausibleValueLow,visit_occurrence.visit_start_date,,2015-01-02,The site opened then\n"
    )
    options = [
        "--overrides",
        str(overrides_path),
        "--exclude",
        "drug_exposure",
        "--today",
        "2015-04-09",
    ]
    assert (
        main(
            ["dashboard", "--cdm", sound.folder, "--results", str(tmp_path), *options],
            spark,
        )
        == 1
    )

    json_rows = [
        json.loads(line)
        for part in tmp_path.glob("results_json/*.json")
        for line in part.read_text().splitlines()
    ]
    assert {
        (row["check_name"], row["field"], row["note"])
        for row in json_rows
        if row["failed"]
    } == {
        (
            "plausibleValueLow",
            "visit_occurrence.visit_start_date",
            "The site opened then",
        ),
        ("plausibleValueHigh", "condition_occurrence.condition_start_date", None),
        ("plausibleValueHigh", "observation_period.observation_period_end_date", None),
    }
    assert not [
        row
        for row in json_rows
        if row["field"].startswith("drug_exposure") or row["error"]
    ]
    csv_rows = [
        row
        for part in tmp_path.glob("results_csv/*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(csv_rows) == len(json_rows)
    assert "Race, for one, is not coded" in {row["note"] for row in csv_rows}


def test_override_without_reason_is_rejected(spark, tmp_path):
    (tmp_path / "overrides.csv").write_text(
        "check_name,tolerance_pct\nplausibleValueLow,50\n"
    )
    with pytest.raises(ValueError, match="reason"):
        dashboard.read_overrides(spark, tmp_path / "overrides.csv")


def test_catalogue_detects_schema_field_and_concept_violations(spark, tmp_path):
    extra_rows = [
        ("death", {"person_id": 1, "death_date": day(39)}),
        (
            "concept_relationship",
            {
                "concept_id_1": RETIRED,
                "concept_id_2": FINDING,
                "relationship_id": "Maps to",
            },
        ),
        make_event(DRUG, 1, PILL, 0, 0, days_supply=400, drug_exposure_id=1),
    ]
    make_database(
        spark,
        tmp_path,
        VALID_ROWS
        + [row for rows, _ in VIOLATIONS_BY_CHECK.values() for row in rows]
        + extra_rows,
    )
    observations = pq.read_table(tmp_path / "observation.parquet").drop_columns(
        ["value_as_number", "provider_id"]
    )
    pq.write_table(
        observations.append_column("provider_id", [["a", "b"]]),
        tmp_path / "observation.parquet",
    )

    stored_cdm = Database(spark, tmp_path, as_stored=True)
    results_df = catalogue.CheckCatalogue(stored_cdm, TODAY, excluded=["note"]).run(
        spark
    )
    rows = collect_sorted(
        results_df, "check_name", "field", "concept_id", "violating", "error"
    )
    actual = {row[:3]: row[3] for row in rows}
    expected = {
        ("cdmTable", "specimen", None): 1,
        ("cdmTable", "person", None): 0,
        ("cdmField", "observation.value_as_number", None): 1,
        ("cdmDatatype", "observation.provider_id", None): 1,
        ("isRequired", "person.year_of_birth", None): 1,
        ("isPrimaryKey", "drug_exposure.drug_exposure_id", None): 1,
        ("isForeignKey", "measurement.person_id", None): 2,
        ("isForeignKey", "measurement.measurement_concept_id", None): 1,
        ("fkDomain", "procedure_occurrence.procedure_concept_id", None): 1,
        ("fkClass", "drug_era.drug_concept_id", None): 1,
        ("isStandardValidConcept", "observation.observation_concept_id", None): 1,
        (
            "standardConceptRecordCompleteness",
            "condition_occurrence.condition_concept_id",
            None,
        ): 1,
        (
            "sourceValueCompleteness",
            "condition_occurrence.condition_source_value",
            None,
        ): 1,
        ("plausibleValueHigh", "drug_exposure.days_supply", None): 1,
        ("plausibleValueLow", "person.day_of_birth", None): 1,
        ("plausibleStartBeforeEnd", "drug_era.drug_era_end_date", None): 1,
        ("plausibleAfterBirth", "condition_occurrence.condition_start_date", None): 1,
        ("plausibleBeforeDeath", "condition_occurrence.condition_start_date", None): 1,
        ("withinVisitDates", "condition_occurrence.condition_start_date", None): 1,
        ("measurePersonCompleteness", "observation_period", None): 1,
        ("measureObservationPeriodOverlap", "observation_period", None): 1,
        ("measureConditionEraCompleteness", "condition_era", None): 2,
        ("commonestUnitOfTest", "measurement.unit_concept_id", TEST): 1,
        (
            "conceptFollowsSourceMapping",
            "condition_occurrence.condition_concept_id",
            DISEASE,
        ): 1,
        ("conceptInHierarchy", "condition_occurrence.condition_concept_id", DISEASE): 0,
        ("conceptInHierarchy", "condition_occurrence.condition_concept_id", RETIRED): 1,
    }
    assert {key: actual.get(key) for key in expected} == expected
    assert len(actual) == len(rows)
    assert not [row for row in rows if row[4] or row[1] == "note"]


def test_every_builtin_check_has_unique_description(sound):
    descriptions = {check.description for check in builtin.all_checks(sound, TODAY)}
    assert len(descriptions) == 36 and all(descriptions)


def test_find_violating_rows_returns_each_row_with_its_violation_count(spark, tmp_path):
    violated_checks = (
        "person_id_unique",
        "condition_start_after_birth",
        "measurement_person_fk",
        "visit_end_after_start",
    )
    rows = [row for name in violated_checks for row in VIOLATIONS_BY_CHECK[name][0]] + [
        person(3),
        period(1, 101, 200),
        period(1, 9, 99),
    ]
    cdm = make_database(spark, tmp_path, VALID_ROWS + rows)
    checks = (
        builtin.person_checks(TODAY)
        + builtin.referential_integrity_checks()
        + builtin.date_checks()
    )
    assert collect_sorted(
        offenders.find_violating_rows(spark, cdm, checks).drop(
            "category", "description"
        )
    ) == [
        ("condition_start_after_birth", "condition_occurrence", 3, 2, 3),
        ("events_within_observation_period", "condition_occurrence", 1, 1, 2),
        ("events_within_observation_period", "condition_occurrence", 2, 1, 2),
        ("every_person_has_observation_period", "person", 3, 3, 1),
        ("measurement_person_fk", "measurement", 5, UNKNOWN_ID, 1),
        ("measurement_person_fk", "measurement", 6, UNKNOWN_ID, 1),
        ("person_id_unique", "person", 2, 2, 1),
        ("visit_end_after_start", "visit_occurrence", 2, 1, 1),
    ]


def test_sample_violating_rows_reconcile_with_check_totals(spark, sample, sample_sql):
    rows = collect_sorted(
        queries.violating_rows(spark, sample),
        "check_name",
        "cdm_table",
        "row_id",
        "violations",
    )
    assert len({row[:3] for row in rows}) == len(rows)
    totals = Counter()
    for name, *_, violation_count in rows:
        totals[name] += violation_count
    suites = (
        sample_sql.expected(f"check_{suite}")
        for suite in ("persons", "references", "concepts", "dates")
    )
    assert totals == Counter(
        {name: count for suite in suites for name, _, count in collect_sorted(suite)}
    )


def rule(concept_id, **columns):
    return "plausibility_rules", {"concept_id": concept_id, **columns}


PLAUSIBILITY_ROWS = [
    *[rule(FINDING, gender_concept_id=FEMALE)] * 2,
    rule(TEST, unit_concept_id=GRAM, value_low=1.0, value_high=5.0),
    rule(TEST, unit_concept_id=GRAM, value_low=2.0, value_high=9.0),
    rule(TEST, unit_concept_id=OUNCE, value_high=math.nan),
    rule(777, unit_concept_id=GRAM, value_low=0.0),
    below(FINDING, DISEASE),
    *[person(2, gender_concept_id=MALE)] * 2,
    person(3, gender_concept_id=0),
    *(make_event(CONDITION, person_id, DISEASE, 0) for person_id in (2, 3, UNKNOWN_ID)),
    *(
        make_event(MEASUREMENT, 1, TEST, 0, unit_concept_id=unit)
        for unit in (TABLET, 0, None)
    ),
    *(
        make_event(MEASUREMENT, 1, TEST, 0, unit_concept_id=GRAM, value_as_number=x)
        for x in (0.9, 1, 9, 9.1, math.nan)
    ),
]
EXPECTED_RULE_COUNTS = [
    ("plausibleGender", FINDING, 0, 1, 2),
    ("plausibleUnitConceptIds", TEST, 0, 1, 9),
    ("plausibleUnitConceptIds", 777, 0, 0, 0),
    ("plausibleValueHigh", TEST, GRAM, 1, 4),
    ("plausibleValueLow", TEST, GRAM, 1, 4),
    ("plausibleValueLow", 777, GRAM, 0, 0),
]
RULE_COLUMNS = ("check_name", "concept_id", "unit_concept_id", "violating", "total")


def test_plausibility_flags_gender_unit_and_range_violations_but_allows_alternate_unit(
    spark, tmp_path
):
    cdm = make_database(spark, tmp_path / "cdm", VALID_ROWS + PLAUSIBILITY_ROWS)
    options = [
        "--cdm",
        cdm.folder,
        "--rules",
        cdm.path("plausibility_rules"),
        "--results",
        str(tmp_path),
    ]
    assert main(["plausibility", *options], spark) == 1
    assert (
        collect_sorted(spark.read.json(str(tmp_path / "results_json")), *RULE_COLUMNS)
        == EXPECTED_RULE_COUNTS
    )


def test_concept_check_error_does_not_block_other_catalogue_checks(spark, tmp_path):
    cdm = make_database(spark, tmp_path, VALID_ROWS + PLAUSIBILITY_ROWS)
    intact_tables = ("person", "concept", CONDITION.name, MEASUREMENT.name)
    malformed_cdm = {name: cdm[name] for name in intact_tables} | {
        "concept_ancestor": spark.range(1)
    }
    results_df = catalogue.CheckCatalogue(
        malformed_cdm, TODAY, rules=cdm["plausibility_rules"]
    ).run(spark)
    assert collect_sorted(results_df.where("error IS NOT NULL"), "check_name") == [
        ("conceptInHierarchy",),
        ("plausibleGender",),
    ]
    assert (
        collect_sorted(results_df.where("unit_concept_id IS NOT NULL"), *RULE_COLUMNS)[
            1:
        ]
        == EXPECTED_RULE_COUNTS[1:]
    )
