"""Tests that incremental updates match a full conversion of the latest versions, even after an interruption."""

from __future__ import annotations

from datetime import date

import pytest

from chartloom.plans.convert import check, convert
from chartloom.plans.incremental import IncrementalCdm
from chartloom.runtime.concurrency import run_concurrently
from chartloom.schemas.cdm import EVENT_TABLES
from chartloom.sources.database import Database
from tests import clinic
from tests.clinic import encounter, fact, patient, ref, resource
from tests.support import DuckDbClient, assert_same_rows, collect_sorted


def version(month: int) -> dict:
    return {"meta": {"lastUpdated": f"2025-{month:02}-01T00:00:00Z"}}


def result(resource_id, value, **members) -> dict:
    return fact(
        "Observation", resource_id, "test", valueQuantity={"value": value}, **members
    )


RETAINED_RESOURCES = [
    patient("ann"),
    patient("untouched"),
    resource("Organization", "north", name="First", address=[{"city": "Town"}]),
    encounter("waits-for-doc", participant=[{"individual": ref("Practitioner/doc")}]),
    encounter("waits-for-patient", who="late"),
    result("waits-for-visit", 1, encounter=ref("Encounter/later")),
    result("waits-for-orphan-visit", 2, encounter=ref("Encounter/waits-for-patient")),
    result("loses-its-visit", 3, encounter=ref("Encounter/called-off")),
    result("overtaken", 9, **version(6)),
    result(None, 4),
    fact("Condition", "orphan-for-now", "disease", who="late"),
    fact("Condition", "orphan-for-good", "disease", who="never"),
    fact("Condition", "of-resent", "disease", who="resent"),
    fact("Condition", "stays", "disease", who="untouched"),
    fact("MedicationRequest", "january", "007", when="2015-01-01"),
    fact("MedicationRequest", "march", "007", when="2015-03-01"),
    # Intentionally invalid JSON.
    "<html>",
]
SUPERSEDED_RESOURCES = [
    patient("resent", birthDate="1970"),
    patient("resent", birthDate="1970-05"),
    encounter("called-off"),
    result("revised", 5, **version(1)),
    result("retracted", 6, when="2019-09-09"),
    fact("Condition", "misfiled", "disease", when="2016-06-06"),
]
NEW_RESOURCES = [
    patient("late"),
    patient("resent", birthDate="1971-01-01"),
    resource("Organization", "south", address=[{"city": "Town"}]),
    resource("Practitioner", "doc"),
    encounter("later"),
    encounter("called-off", status="cancelled"),
    result("revised", 7, **version(3)),
    result("retracted", 6, status="entered-in-error"),
    fact("Condition", "misfiled", "disease", when="2016-06-06", who="late"),
    fact("MedicationRequest", "bridge", "combination", when="2015-01-31"),
]
STALE_RESOURCES = [
    resource("Organization", "north", name="Second"),
    result("revised", 6, **version(2)),
    result("overtaken", 8, **version(5)),
    result("overtaken", 0),
]
FIRST_EXPORT = {"e1/all.ndjson": RETAINED_RESOURCES + SUPERSEDED_RESOURCES}
SECOND_EXPORT = {"e2/all.ndjson": NEW_RESOURCES + STALE_RESOURCES}


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    """Run two full conversions: the first export, and only the latest versions across both exports."""

    def run_full_conversion(files):
        output = Database(spark, tmp_path_factory.mktemp("cdm"))
        convert(clinic.make_deliveries(spark, files), clinic.vocabulary(spark), output)
        return output

    latest_files = {"e1/all.ndjson": RETAINED_RESOURCES, "e2/all.ndjson": NEW_RESOURCES}
    tmp_path_factory.getbasetemp()
    return run_concurrently(
        spark,
        [
            lambda: run_full_conversion(FIRST_EXPORT),
            lambda: run_full_conversion(latest_files),
        ],
    )


@pytest.fixture(scope="module")
def updated(spark, converted, tmp_path_factory):
    cdm = IncrementalCdm(
        spark, tmp_path_factory.mktemp("state"), converted[0], shelves=2
    )
    all_deliveries = clinic.make_deliveries(spark, FIRST_EXPORT | SECOND_EXPORT)
    cdm.adopt(converted[0])

    def interrupt_write(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cdm.files, "write", interrupt_write)
        cdm.update(all_deliveries)
    assert cdm.tables()["person"].count() == 3

    assert cdm.update(all_deliveries)
    assert not cdm.update(all_deliveries)
    return cdm


@pytest.fixture(scope="module")
def published(spark, updated, tmp_path_factory):
    output = Database(spark, tmp_path_factory.mktemp("published"))
    updated.publish(output)
    return output


def build_source_id_query(
    table: str, *linked_tables: str, left_out: tuple[str, ...] = ()
) -> str:
    """Build a query on `table` that replaces the surrogate keys of `linked_tables` with source resource IDs."""
    source_id_exprs = (
        f"(SELECT source_id FROM etl_provenance WHERE cdm_table = '{name}' AND cdm_pk = {name}_id) AS {name}"
        for name in dict.fromkeys(linked_tables)
    )
    excluded_columns = {*(f"{name}_id" for name in linked_tables), *left_out}
    return f"SELECT {', '.join(source_id_exprs)}, * EXCLUDE ({', '.join(excluded_columns)}) FROM {table} AS own"


COMPARISON_QUERIES = {
    **{
        table.name: build_source_id_query(
            table.name, table.name, "person", "visit_occurrence", "provider"
        )
        for table in EVENT_TABLES
    },
    **{
        name: build_source_id_query(name, "person", left_out=(f"{name}_id",))
        for name in ("person", "observation_period", "drug_era", "condition_era")
    },
    **{
        name: f"FROM {name}"
        for name in ("provider", "care_site", "location", "etl_rejects", "etl_issues")
    },
    "etl_summary": "FROM etl_summary WHERE section <> 'seen'",
}


@pytest.mark.parametrize("table", COMPARISON_QUERIES)
def test_incremental_update_matches_full_conversion_of_latest_versions(
    published, converted, table
):
    assert_same_rows(
        *(
            DuckDbClient(cdm.folder).run(COMPARISON_QUERIES[table])
            for cdm in (published, converted[1])
        )
    )


def test_revised_measurement_is_upserted_with_same_id(published, converted):
    query = """SELECT measurement_id, value_as_number FROM measurement
        JOIN etl_provenance ON cdm_table = 'measurement' AND cdm_pk = measurement_id
        WHERE source_id = 'revised'"""
    before, after = (
        collect_sorted(DuckDbClient(cdm.folder).run(query))
        for cdm in (converted[0], published)
    )
    assert (before, after) == ([(6, 5.0)], [(6, 7.0)])


def test_ids_are_removed_only_for_retracted_or_duplicate_rows_and_never_reused(
    published, converted
):
    before, after = (
        set(collect_sorted(cdm["etl_provenance"], "cdm_table", "cdm_pk", "source_id"))
        for cdm in (converted[0], published)
    )
    expected_removed = {
        ("person", 3, "resent"),
        ("visit_occurrence", 2, "called-off"),
        ("measurement", 7, "retracted"),
    }
    assert before - after == expected_removed
    assert len({row[:2] for row in before | after}) == len(before | after)


def test_update_rewrites_only_affected_rows(updated):
    update_counts = {
        row[0]: row[1:]
        for row in collect_sorted(updated.history().where("update = 2").drop("update"))
    }
    assert update_counts["person"] == (2, 1, 4)
    assert update_counts["condition_occurrence"] == (2, 1, 4)
    assert update_counts["measurement"] == (4, 5, 6)
    assert update_counts["drug_exposure"] == (1, 0, 3)
    assert update_counts["observation_period"] == (2, 1, 4)
    assert update_counts["rejected"] == (2, 2, 4)
    assert update_counts["duplicate"] == (4, 0, 5)


def test_all_quality_checks_pass_after_update(published):
    assert (
        collect_sorted(check(published, date(2026, 2, 1))["checks"], "passed")
        == [(True,)] * 36
    )
