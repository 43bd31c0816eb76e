"""Readers see a consistent database release, even if the job writing the next one fails."""

from __future__ import annotations

import pytest

from chartloom.cli import main
from chartloom.plans import convert
from chartloom.plans.releases import list_release_folders
from chartloom.schemas.fhir import MAPPED_TYPES
from chartloom.sources.database import Database, DraftRelease
from tests import clinic
from tests.clinic import encounter, fact, patient, resource
from tests.support import DuckDbClient, track_rows_read, collect_sorted

OLD_FILES = {
    "b.ndjson": [
        patient("ann"),
        encounter("stay"),
        fact("Condition", "plain", "disease"),
        fact("Condition", "history", "history"),
        fact("Procedure", "cut", "surgery"),
    ],
    "c.ndjson": [fact("Device", "pump", "pump")],
}
NEW_FILES = {"a.ndjson": [patient("bob")], "b.ndjson": OLD_FILES["b.ndjson"]}


def publish(database, **tables):
    with DraftRelease(database) as draft:
        draft.write_all(
            {name: database.spark.range(n, n + 1) for name, n in tables.items()}
        )
        draft.publish("numbers")


def get_first_id_by_table(database):
    return {name: database[name].first().id for name in database}


def test_readers_have_snapshot_isolation_and_unchanged_tables_carry_over(
    spark, tmp_path
):
    writer = Database(spark, tmp_path)
    writer.write("loose", spark.range(1))
    publish(writer, a=1, b=1, c=1)
    reader = Database(spark, tmp_path)
    publish(writer, a=2, b=2)
    assert (
        get_first_id_by_table(reader)
        == get_first_id_by_table(Database(spark, tmp_path, release=1))
        == dict(a=1, b=1, c=1, loose=0)
    )
    assert (
        get_first_id_by_table(writer)
        == get_first_id_by_table(Database(spark, tmp_path))
        == dict(a=2, b=2, c=1, loose=0)
    )
    with pytest.raises(FileNotFoundError, match="no release 3"):
        Database(spark, tmp_path, release=3)

    assert main(["restore", "--tables", str(tmp_path), "--old", "1"], spark) == 0
    restored = Database(spark, tmp_path)
    assert restored.snapshot.number == 3 and get_first_id_by_table(
        restored
    ) == get_first_id_by_table(reader)
    assert collect_sorted(list_release_folders(restored), "release", "in_use") == [
        (1, True),
        (2, False),
    ]


def test_concurrent_publish_conflicts_and_killed_job_leaves_only_an_orphan_folder(
    spark, tmp_path
):
    abandoned_draft = DraftRelease(Database(spark, tmp_path))
    abandoned_draft.write("a", spark.range(9, 10))
    with pytest.raises(FileExistsError), DraftRelease(
        Database(spark, tmp_path)
    ) as stale_draft:
        stale_draft.write("a", spark.range(8, 9))
        publish(Database(spark, tmp_path), a=1)
        stale_draft.publish("too late")
    publish(Database(spark, tmp_path), a=2)

    database = Database(spark, tmp_path)
    assert get_first_id_by_table(database) == {"a": 2}
    assert collect_sorted(list_release_folders(database), "release", "in_use") == [
        (None, False),
        (1, False),
        (2, True),
    ]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Build a CDM with two releases and a refresh between them that fails on its last table."""
    cdm = Database(spark, tmp_path_factory.mktemp("releases"))
    vocab = clinic.vocabulary(spark)
    concept_subset = vocab["concept"].where(
        f"concept_id NOT IN ({clinic.HISTORY}, {clinic.SURGERY})"
    )
    convert.convert(
        clinic.make_deliveries(spark, OLD_FILES),
        vocab | {"concept": concept_subset},
        cdm,
    )
    cdm.write("etl_checks", spark.range(1))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(convert, "_write_summary", None)
        convert.convert(clinic.make_deliveries(spark, {}), vocab, cdm)
    assert collect_sorted(
        DuckDbClient(cdm.folder).run("SELECT person_source_value FROM person")
    ) == [("ann",)]
    assert Database(spark, cdm.folder)["etl_summary"].count() == 30

    convert.convert(clinic.make_deliveries(spark, NEW_FILES), vocab, cdm)
    return cdm


def test_failed_refresh_is_rolled_back_and_check_results_do_not_carry_over(
    spark, refreshed
):
    assert collect_sorted(list_release_folders(refreshed), "release", "in_use") == [
        (1, False),
        (2, True),
    ]
    assert (
        "etl_checks" in Database(spark, refreshed.folder, release=1)
        and "etl_checks" not in refreshed
    )


# Synthetic edge cases: duplicates, a missing id and type, an orphan, an unmapped type and malformed JSON.
EDGE_CASE_FILES = OLD_FILES | {
    "d.ndjson": [
        patient("ann"),
        patient(None),
        *[fact("MedicationRequest", "dose", "combination")] * 2,
        fact("Device", None, "pump", who="nobody"),
        resource("Claim", "claim"),
        {"id": "untyped"},
        '{"resourceType": "Patient"',
    ],
    "e.ndjson": [""],
}


@pytest.mark.parametrize("files", [EDGE_CASE_FILES, {}], ids=["odd", "empty"])
def test_summary_matches_written_tables_without_scanning_them(
    spark, tmp_path, monkeypatch, files
):
    read_counts = []
    write_summary = convert._write_summary

    def write_summary_spy(*args):
        with track_rows_read(spark) as get_rows_read:
            summary = write_summary(*args)
        read_counts.append(get_rows_read())
        return summary

    monkeypatch.setattr(convert, "_write_summary", write_summary_spy)
    cdm = Database(spark, tmp_path)
    summary = convert.convert(
        clinic.make_deliveries(spark, files), clinic.vocabulary(spark), cdm
    )

    resource_types = (
        [name for (name,) in collect_sorted(cdm["etl_records"], "resource_type")]
        if files
        else []
    )
    pair_count = sum(
        n for (n,) in collect_sorted(cdm["drug_era"], "drug_exposure_count")
    )
    expected = [
        *(("seen", name, resource_types.count(name)) for name in MAPPED_TYPES),
        *(("written", name, cdm[name].count()) for name in convert.POPULATED_TABLES),
        ("total", "files", len(files)),
        ("total", "rejected", cdm["etl_rejects"].count()),
        ("total", "ingredient_pairs", pair_count),
    ]
    assert collect_sorted(summary) == sorted(expected) and bool(pair_count) == bool(
        files
    )
    # Building a DataFrame of literals reads a single source row.
    assert read_counts == [1]


def test_compare_matches_resources_by_file_path_and_position(
    spark, refreshed, tmp_path
):
    assert (
        main(
            [
                "compare",
                "--cdm",
                refreshed.folder,
                "--old",
                "1",
                "--results",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    columns = "file_path pos change old_id old_concept_id new_table new_id new_concept_id".split()
    assert collect_sorted(Database(spark, tmp_path)["release_changes"], *columns) == [
        ("a.ndjson", 1, "added", None, None, "person", 1, None),
        ("b.ndjson", 1, "renumbered", 1, None, "person", 2, None),
        ("b.ndjson", 2, "kept", 1, None, "visit_occurrence", 1, None),
        (
            "b.ndjson",
            3,
            "kept",
            1,
            clinic.DISEASE,
            "condition_occurrence",
            1,
            clinic.DISEASE,
        ),
        ("b.ndjson", 4, "moved", 2, 0, "observation", 1, clinic.HISTORY),
        ("b.ndjson", 5, "remapped", 1, 0, "procedure_occurrence", 1, clinic.SURGERY),
        ("c.ndjson", 1, "removed", 1, clinic.PUMP, None, None, None),
    ]


def test_trace_prints_source_json_and_fails_on_unknown_id(
    spark, refreshed, tmp_path, capsys
):
    args = ["trace", "--cdm", refreshed.folder, "--table", "person", "--ids", "2"]
    assert (
        main([*args, "--source", clinic.write_files(tmp_path, NEW_FILES)], spark) == 0
    )
    assert (
        'b.ndjson\t1\tPatient\tann\t{"resourceType": "Patient", "id": "ann"'
        in capsys.readouterr().out
    )
    assert main([*args, "3"], spark) == 1
