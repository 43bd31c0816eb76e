"""Tests that exporting and reading bundles take few scans and handle edge-case rows."""

from __future__ import annotations

from chartloom.exports import bundles
from chartloom.operators.frames import with_exprs
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries
from tests import clinic
from tests.clinic import encounter, fact, patient, ref, resource
from tests.support import track_rows_read, collect_sorted
from tests.test_exports import POPULATION_FILES, SERVER_URL


def edge_case_deliveries(spark) -> Deliveries:
    """Build input with duplicate and null ids, a missing patient, a dangling reference and null line numbers."""
    visit = encounter(
        "visit",
        location=[ref(f"Location/{name}") for name in ("ward", "gone", "unplaced")],
    )
    observations = [
        fact("Observation", None, "test", who="bob", encounter=ref("Encounter/visit"))
    ] * 60
    missing_patient_id = [patient(None), fact("Device", "lost", "pump", patient=None)]
    files = {
        "a.ndjson": [
            *[patient("ann"), visit, resource("Location", "ward")] * 2,
            *missing_patient_id,
        ],
        "b.ndjson": [patient("bob"), *observations, patient("cy")],
        "unnumbered.ndjson": [
            fact("Device", "pump", "pump"),
            resource("Location", "unplaced"),
        ],
    }
    deliveries = clinic.make_deliveries(spark, files)
    lines = with_exprs(
        deliveries.lines, line_no="if(file_path = 'unnumbered.ndjson', NULL, line_no)"
    )
    return Deliveries(lines, deliveries.files)


def test_read_entries_scans_part_files_once(large_spark, tmp_path):
    bundles.export_bundles(
        clinic.make_deliveries(large_spark, POPULATION_FILES), str(tmp_path), SERVER_URL
    )
    line_count = large_spark.read.text(str(tmp_path / "bundles")).count()
    with track_rows_read(large_spark) as rows_read:
        patient_ids = collect_sorted(
            bundles.read_entries(large_spark, str(tmp_path)), "patient_id"
        )
    assert patient_ids == [("ann",)] * 5 + [("big/one",)] * 301
    assert rows_read() <= line_count + Database(large_spark, tmp_path)["index"].count()


def test_edge_case_entries_have_exact_byte_offsets_and_references_checked_per_bundle(
    large_spark, tmp_path
):
    bundles.export_bundles(edge_case_deliveries(large_spark), str(tmp_path), SERVER_URL)
    index = Database(large_spark, tmp_path)["index"]
    end_offsets = {}
    for file_name, start_offset, size in collect_sorted(
        index, "file_name", "first_byte", "bytes"
    ):
        assert start_offset == end_offsets.get(file_name, 0)
        end_offsets[file_name] = start_offset + size
    assert end_offsets == {
        path.name: path.stat().st_size for path in tmp_path.glob("bundles/part-*")
    }
    assert index.where("patient_id = 'bob'").count() > 2

    reference_counts = bundles.count_references(
        bundles.read_entries(large_spark, str(tmp_path))
    )
    assert collect_sorted(
        reference_counts, "patient_id", "resource_id", "n_references", "n_unresolved"
    ) == [
        ("ann", "ann", 0, 0),
        *[("ann", "visit", 4, 2)] * 2,
        ("ann", "ward", 0, 0),
        *[("bob", None, 2, 1)] * 60,
        ("bob", "bob", 0, 0),
        ("cy", "cy", 0, 0),
    ]


def test_export_scans_once_for_all_reports_and_once_for_reference_targets(
    spark, tmp_path
):
    visits = [
        encounter(f"visit-{n}", location=[ref("Location/ward")]) for n in range(500)
    ]
    files = {"a.ndjson": [patient("ann"), resource("Location", "ward"), *visits]}
    with track_rows_read(spark) as rows_read:
        sizes = bundles.export_bundles(
            clinic.make_deliveries(spark, files), str(tmp_path), SERVER_URL
        )
    assert collect_sorted(sizes) == [("ann", 500, 1, 0, 502)]
    # One scan each for the reference targets, reports, partition bounds, part files and index.
    assert rows_read() < 6 * len(visits)


def test_patient_counts_include_edge_cases_but_type_counts_only_written_entries(
    large_spark, tmp_path
):
    sizes = bundles.export_bundles(
        edge_case_deliveries(large_spark), str(tmp_path), SERVER_URL
    )
    assert sizes.columns == [
        "patient_id",
        "n_clinical",
        "n_shared",
        "n_missing",
        "n_entries",
    ]
    assert collect_sorted(sizes) == [
        ("ann", 3, 1, 3, 4),
        ("bob", 60, 0, 0, 61),
        ("cy", 0, 0, 0, 1),
    ]
    type_counts = collect_sorted(bundles.read_type_counts(large_spark, str(tmp_path)))
    assert type_counts == [
        ("Encounter", 2),
        ("Location", 1),
        ("Observation", 60),
        ("Patient", 3),
    ]


def test_empty_export_produces_empty_reports(spark, tmp_path):
    assert (
        collect_sorted(
            bundles.export_bundles(
                clinic.make_deliveries(spark, {}), str(tmp_path), SERVER_URL
            )
        )
        == []
    )
    assert collect_sorted(bundles.read_type_counts(spark, str(tmp_path))) == []
