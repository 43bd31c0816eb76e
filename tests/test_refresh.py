"""Test that an incremental refresh parses only new and changed files and matches a full conversion."""

from __future__ import annotations

import pytest

from chartloom.conversion import refresh, resources
from chartloom.plans import convert
from chartloom.sources.database import Database
from tests import clinic
from tests.clinic import bundle, encounter, fact, patient, ref
from tests.support import DuckDbClient, assert_same_rows, collect_sorted

UNCHANGED_FILES = {
    "same.ndjson": [
        fact("Observation", "waits", "test", who="bob", encounter=ref("Encounter/stay"))
    ],
    "same.json": bundle(patient("ann"), fact("Condition", "plain", "disease")),
}
FILES_BEFORE = UNCHANGED_FILES | {
    "edited.json": patient("cy", birthDate="1970"),
    "gone.ndjson": [patient("dee")],
    "swapped.ndjson": [patient("eve"), patient("fay")],
}
FILES_AFTER = UNCHANGED_FILES | {
    "added.ndjson": [patient("bob"), encounter("stay", who="bob")],
    "edited.json": patient("cy", birthDate="1971"),
    "swapped.ndjson": [patient("fay"), patient("eve")],
}


@pytest.fixture
def parsed(monkeypatch) -> set[str]:
    """Record the paths of the files passed to the parser."""
    paths = set()
    for name in ("line_texts", "file_texts"):

        def spy(df, *args, original=getattr(resources, name)):
            paths.update(path for (path,) in collect_sorted(df, "file_path"))
            return original(df, *args)

        monkeypatch.setattr(resources, name, spy)
    return paths


def test_unchanged_files_are_relinked_and_remapped_but_not_reparsed(
    spark, tmp_path, parsed
):
    cdm = Database(spark, tmp_path / "cdm")
    vocabulary = clinic.vocabulary(spark)
    release = convert.Release()
    convert.convert(clinic.make_deliveries(spark, FILES_BEFORE), {}, cdm)
    parsed.clear()
    convert.convert(
        clinic.make_deliveries(spark, FILES_AFTER), vocabulary, cdm, release
    )
    assert parsed == FILES_AFTER.keys() - UNCHANGED_FILES.keys()

    convert.convert(
        clinic.make_deliveries(spark, FILES_AFTER),
        vocabulary,
        Database(spark, tmp_path / "anew"),
        release,
    )
    refreshed_db = DuckDbClient(tmp_path / "cdm")
    rebuilt_db = DuckDbClient(tmp_path / "anew")
    for name in (
        *convert.POPULATED_TABLES,
        "etl_records",
        "etl_rejects",
        "etl_issues",
        "etl_summary",
    ):
        assert_same_rows(
            refreshed_db.run(f"FROM {name}"), rebuilt_db.run(f"FROM {name}")
        )


def test_parser_change_invalidates_cached_records(
    large_spark, tmp_path, parsed, monkeypatch
):
    deliveries = clinic.make_deliveries(large_spark, FILES_BEFORE)
    previous_cdm = Database(large_spark, tmp_path)

    def run_extraction():
        parsed.clear()
        return refresh.extract_records_incrementally(
            deliveries, refresh.fingerprints(deliveries), previous_cdm
        )

    initial_df = previous_cdm.write("etl_records", run_extraction())
    previous_cdm.write(refresh.FINGERPRINTS_TABLE, refresh.fingerprints(deliveries))
    assert_same_rows(run_extraction(), initial_df)
    assert not parsed
    monkeypatch.setattr(refresh, "_PARSING_PACKAGES", ("conversion",))
    assert_same_rows(run_extraction(), initial_df)
    assert parsed == FILES_BEFORE.keys()
