"""The 36 built-in checks run after every conversion. They have zero tolerance: a single violation fails a check."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartloom.derived.periods import read_observation_periods
from chartloom.operators.frames import exprs, union_all
from chartloom.operators.intervals import interval_boundaries, count_overlapping_pairs
from chartloom.operators.joins import lookup
from chartloom.quality.checks import (
    COMPLETENESS,
    CONFORMANCE,
    PLAUSIBILITY,
    Check,
    CoverageTest,
    ForeignKeyTest,
    QueryTest,
    RowTest,
    Test,
    ValueTest,
    measure,
)
from chartloom.quality.common import (
    CONCEPT,
    PERIOD_DATE_COLUMNS,
    PERSON,
    VISIT_SPAN,
    orphan_key_test,
    end_before_start_test,
    non_ingredient_test,
    domain_mismatch_test,
)
from chartloom.quality.descriptions import CHECK_DESCRIPTIONS
from chartloom.schemas.cdm import (
    CONDITION,
    DRUG,
    MEASUREMENT,
    OBSERVATION,
    PROCEDURE,
    VISIT,
    EventTable,
)
from chartloom.sources.database import Tables

_MAX_PLAUSIBLE_AGE = 120


def _build_checks(category: str, **tests: Test | list[Test]) -> list[Check]:
    return [
        Check(
            name,
            category,
            tuple(test) if isinstance(test, list) else (test,),
            description=CHECK_DESCRIPTIONS[name],
        )
        for name, test in tests.items()
    ]


def _unknown_person_test(table: str) -> ForeignKeyTest:
    return orphan_key_test(table, "person_id", PERSON)


def _wrong_domain_test(table: EventTable) -> ForeignKeyTest:
    return domain_mismatch_test(table.name, table.concept, table.domain)


def _nonstandard_concept_test(table: EventTable) -> ForeignKeyTest:
    return ForeignKeyTest(
        table.name, table.concept, CONCEPT, "key <> 0 AND NOT is_standard"
    )


def _reversed_dates_test(table: EventTable) -> RowTest:
    return end_before_start_test(table.name, table.start, table.end)


def person_checks(today: date) -> list[Check]:
    """Return the checks on person id, gender and date of birth."""
    birth_date_mismatch = """birth_datetime IS NOT NULL AND (year(birth_datetime) <> year_of_birth
        OR month(birth_datetime) IS DISTINCT FROM month_of_birth
        OR day(birth_datetime) IS DISTINCT FROM day_of_birth)"""
    birth_year_range = f"{today.year - _MAX_PLAUSIBLE_AGE} AND {today.year}"
    return [
        *_build_checks(
            CONFORMANCE,
            person_id_unique=ValueTest("person", "person_id"),
            gender_concept_id_valid=orphan_key_test(
                "person", "gender_concept_id", CONCEPT
            ),
            gender_concept_in_gender_domain=domain_mismatch_test(
                "person", "gender_concept_id", "Gender"
            ),
            birth_datetime_matches_birth_date_parts=RowTest(
                "person", birth_date_mismatch
            ),
        ),
        *_build_checks(
            COMPLETENESS,
            year_of_birth_present=RowTest("person", "year_of_birth IS NULL"),
        ),
        *_build_checks(
            PLAUSIBILITY,
            year_of_birth_plausible=RowTest(
                "person", f"year_of_birth NOT BETWEEN {birth_year_range}"
            ),
            month_of_birth_plausible=RowTest(
                "person", "month_of_birth NOT BETWEEN 1 AND 12"
            ),
            day_of_birth_plausible=RowTest(
                "person", "day_of_birth NOT BETWEEN 1 AND 31"
            ),
        ),
    ]


def referential_integrity_checks() -> list[Check]:
    """Return checks that person and visit foreign keys resolve and that every person has an observation period."""
    return [
        *_build_checks(
            CONFORMANCE,
            condition_person_fk=_unknown_person_test(CONDITION.name),
            measurement_person_fk=_unknown_person_test(MEASUREMENT.name),
            drug_person_fk=_unknown_person_test(DRUG.name),
            visit_fk_resolves=orphan_key_test(MEASUREMENT.name, VISIT.id, VISIT_SPAN),
            visit_fk_resolves_conditions=orphan_key_test(
                CONDITION.name, VISIT.id, VISIT_SPAN
            ),
        ),
        *_build_checks(
            COMPLETENESS,
            every_person_has_observation_period=CoverageTest(
                "observation_period", every_copy=True
            ),
        ),
    ]


def concept_checks(cdm: Tables) -> list[Check]:
    """Return checks that concepts are standard and in their table's domain. Ids missing from the vocabulary pass.

    The two multi-table checks also cover observations and procedures, if `cdm` has those tables.
    """
    coded_tables = [
        table
        for table in (CONDITION, MEASUREMENT, DRUG, OBSERVATION)
        if table.name in cdm
    ]
    type_fields = [
        (table.name, table.type_concept)
        for table in (*coded_tables, VISIT, PROCEDURE)
        if table.name in cdm
    ]
    type_fields.append(("observation_period", "period_type_concept_id"))
    return _build_checks(
        CONFORMANCE,
        condition_concept_is_standard=_nonstandard_concept_test(CONDITION),
        all_event_concepts_are_standard=[
            _nonstandard_concept_test(table) for table in coded_tables
        ],
        condition_concept_in_condition_domain=_wrong_domain_test(CONDITION),
        measurement_concept_in_measurement_domain=_wrong_domain_test(MEASUREMENT),
        drug_concept_in_drug_domain=_wrong_domain_test(DRUG),
        all_type_concepts_are_standard=[
            ForeignKeyTest(*field, CONCEPT, "NOT is_standard") for field in type_fields
        ],
    )


def _count_periods_by_day(cdm: Tables) -> DataFrame:
    """Count conditions and observation periods per person and `day`.

    `conditions` counts those starting that day, `periods` is the person's total, and `missed` counts the
    periods that do not contain the day.
    """
    periods = read_observation_periods(cdm)
    timeline = union_all(
        [
            cdm[CONDITION.name].selectExpr(
                "person_id", f"{CONDITION.start} AS day", "1L AS conditions"
            ),
            periods.selectExpr("person_id", "start_date AS day", "1L AS periods"),
            interval_boundaries(periods, ["person_id"]).selectExpr(
                "person_id", "day", "opened - closed AS change"
            ),
        ]
    )
    sums = (
        f"coalesce(sum({column}), 0) AS {column}"
        for column in ("conditions", "periods", "change")
    )
    total_periods = "sum(periods) OVER (PARTITION BY person_id)"
    open_periods = "sum(change) OVER (PARTITION BY person_id ORDER BY day)"
    return (
        timeline.groupBy("person_id", "day")
        .agg(*exprs(*sums))
        .selectExpr(
            "person_id",
            "day",
            "conditions",
            f"{total_periods} AS periods",
            f"{open_periods} AS open",
        )
        .selectExpr("*", "periods - open AS missed")
    )


def _count_pairs_outside_periods(cdm: Tables) -> DataFrame:
    """Count each person's (condition, period) pairs where the condition starts outside the period, without a join."""
    return _count_periods_by_day(cdm).selectExpr(
        "conditions * missed AS violating", "conditions * periods AS total"
    )


def _conditions_outside_periods(cdm: Tables) -> DataFrame:
    violating_days = _count_periods_by_day(cdm).where("conditions * missed > 0")
    conditions = cdm[CONDITION.name].withColumnsRenamed(
        {CONDITION.id: "row_id", CONDITION.start: "day"}
    )
    join_keys = ["person_id", "day"]
    return lookup(
        conditions,
        violating_days.selectExpr(*join_keys, "missed AS violations"),
        join_keys,
        "inner",
    )


def date_checks() -> list[Check]:
    """Return checks that dates are in order, not before the birth year, and within observation periods."""
    year_start = f"trunc({CONDITION.start}, 'year')"
    return _build_checks(
        PLAUSIBILITY,
        condition_end_after_start=_reversed_dates_test(CONDITION),
        observation_period_end_after_start=end_before_start_test(
            "observation_period", *PERIOD_DATE_COLUMNS
        ),
        visit_end_after_start=_reversed_dates_test(VISIT),
        drug_end_not_before_start=_reversed_dates_test(DRUG),
        condition_start_after_birth=ForeignKeyTest(
            CONDITION.name,
            "person_id",
            PERSON,
            "year(day) < year_of_birth",
            day=year_start,
            weight="parent_rows",
        ),
        events_within_observation_period=QueryTest(
            CONDITION.name, _count_pairs_outside_periods, _conditions_outside_periods
        ),
    )


def _count_overlapping_drug_eras(cdm: Tables) -> DataFrame:
    keys = ["person_id", "drug_concept_id"]
    eras = cdm["drug_era"].selectExpr(
        *keys, "drug_era_start_date AS start_date", "drug_era_end_date AS end_date"
    )
    return count_overlapping_pairs(eras, keys).selectExpr(
        "pairs AS violating", "pairs AS total"
    )


def era_checks() -> list[Check]:
    """Return checks on era date order, overlaps, ingredient concepts and person keys, however the eras were built."""
    return [
        *_build_checks(
            PLAUSIBILITY,
            drug_era_end_after_start=end_before_start_test(
                "drug_era", "drug_era_start_date", "drug_era_end_date"
            ),
            condition_era_end_after_start=end_before_start_test(
                "condition_era", "condition_era_start_date", "condition_era_end_date"
            ),
        ),
        *_build_checks(
            CONFORMANCE,
            drug_era_concept_is_ingredient=non_ingredient_test("drug_era"),
            eras_do_not_overlap=QueryTest("drug_era", _count_overlapping_drug_eras),
            era_person_fk=[
                _unknown_person_test("drug_era"),
                _unknown_person_test("condition_era"),
            ],
        ),
    ]


def full_cdm_checks() -> list[Check]:
    """Return the checks on tables that a conversion writes but research extracts often omit."""
    provenance_test = CoverageTest(
        "etl_provenance", "cdm_pk", among="cdm_table = 'person'", every_copy=True
    )
    return [
        *_build_checks(
            CONFORMANCE,
            observation_concept_in_observation_domain=_wrong_domain_test(OBSERVATION),
            procedure_concept_in_procedure_domain=_wrong_domain_test(PROCEDURE),
            procedure_person_fk=_unknown_person_test(PROCEDURE.name),
        ),
        *_build_checks(
            PLAUSIBILITY, procedure_end_not_before_start=_reversed_dates_test(PROCEDURE)
        ),
        *_build_checks(COMPLETENESS, every_person_has_provenance=provenance_test),
    ]


def all_checks(cdm: Tables, today: date) -> list[Check]:
    return [
        *person_checks(today),
        *referential_integrity_checks(),
        *concept_checks(cdm),
        *date_checks(),
        *era_checks(),
        *full_cdm_checks(),
    ]


def violations(spark: SparkSession, cdm: Tables, checks: Sequence[Check]) -> DataFrame:
    """Run `checks` and return (check_name, category, violations) for each."""
    return measure(spark, cdm, checks).selectExpr(
        "check_name", "category", "violating AS violations"
    )
