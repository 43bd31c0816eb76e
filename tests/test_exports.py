"""Tests for export round trips and completeness audits."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from datetime import UTC, datetime
from functools import partial

from chartloom.cli import main
from chartloom.conversion.resources import parse_resources, read_resource_texts
from chartloom.exports import audits, bulk, bundles, extraction, fields, queries
from chartloom.sources.deliveries import Deliveries
from tests import clinic
from tests.clinic import bundle, encounter, fact, patient, ref, resource
from tests.support import DuckDbClient, stage_total, collect_sorted


def read_exported_resources(spark, folder) -> list[dict]:
    texts = read_resource_texts(Deliveries.from_folder(spark, str(folder)))
    return sorted(
        (json.loads(text) for (text,) in collect_sorted(texts, "json")),
        key=lambda res: res["id"] or "",
    )


def last_updated_meta(timestamp):
    return {"meta": {"lastUpdated": timestamp}}


def test_bulk_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    recent = [
        patient(
            "a",
            name=[{"family": 'Zoë "Q"\n'}],
            **last_updated_meta("2020-01-01T00:00:00.5Z"),
        ),
        patient("b", **last_updated_meta("2021-01-01T00:00:00+01:00")),
        fact(
            "Observation",
            "c",
            "test",
            valueQuantity={"value": 48.6},
            **last_updated_meta("2022-01-01T00:00:00Z"),
        ),
    ]
    others = [
        patient("d", **last_updated_meta("2020-01-01T00:00:00Z")),
        encounter("e", **last_updated_meta("recently")),
    ]
    files = {
        "lines.ndjson": [json.dumps(recent[0]) + "\r", *others, resource("Claim", "f")],
        "pretty.json": json.dumps(recent[1], indent=2),
        "bundle.json": bundle(recent[2]),
    }
    source = clinic.write_files(tmp_path / "in", files)
    assert (
        main(["export", "--source", source, "--output", str(tmp_path / "out")], spark)
        == 0
    )
    assert read_exported_resources(spark, tmp_path / "out") == recent + others

    types = ["Patient", "Observation", "Encounter", "Device"]
    since = datetime(2020, 1, 1, tzinfo=UTC)
    counts = bulk.export_by_type(
        clinic.make_deliveries(spark, files), str(tmp_path / "out"), types, since
    )
    assert collect_sorted(counts) == [
        ("Device", 0, 0, 0),
        ("Encounter", 0, 0, 1),
        ("Observation", 1, 0, 0),
        ("Patient", 2, 1, 0),
    ]
    assert read_exported_resources(spark, tmp_path / "out") == recent


ANN_PATIENT = patient(
    "ann", birthDate=None, generalPractitioner=[ref("Practitioner/doc")]
)
LARGE_PATIENT = patient("big/one")
PRACTITIONER = resource(
    "Practitioner", "doc", qualification=[{"issuer": ref("Organization/board")}]
)
VISIT = encounter(
    "visit",
    status="cancelled",
    participant=[{"individual": ref("Practitioner/doc")}],
    location=[ref("Location/gone")],
)
LARGE_PATIENT_OBSERVATIONS = [
    fact("Observation", f"result-{n}", "test", who="x", subject=ref("urn:uuid:big/one"))
    for n in range(300)
]
DEVICE_WITHOUT_ID = fact("Device", None, "pump")
POPULATION_FILES = {
    "a.ndjson": [
        patient("ann"),
        VISIT,
        VISIT,
        DEVICE_WITHOUT_ID,
        PRACTITIONER,
        resource("Organization", "board"),
        fact("Device", "lost", "pump", who="nobody"),
    ],
    "b.json": bundle(
        ANN_PATIENT,
        resource("Practitioner", "doc"),
        resource("Claim", "claim", patient=ref("Patient/ann")),
    ),
    "c.ndjson": [*LARGE_PATIENT_OBSERVATIONS, LARGE_PATIENT],
}


SERVER_URL = "https://ehr.example/r4"


def exported(*resources: dict) -> dict:
    def make_entry(res: dict) -> dict:
        url = (
            {"fullUrl": f"{SERVER_URL}/{res['resourceType']}/{res['id']}"}
            if res["id"]
            else {}
        )
        return url | {"resource": res}

    return {
        "resourceType": "Bundle",
        "type": "collection",
        "entry": list(map(make_entry, resources)),
    }


def test_small_and_large_patient_bundles_round_trip_with_same_layout(
    large_spark, tmp_path
):
    sizes = bundles.export_bundles(
        clinic.make_deliveries(large_spark, POPULATION_FILES),
        str(tmp_path),
        SERVER_URL + "/",
    )
    assert collect_sorted(sizes) == [("ann", 3, 1, 1, 5), ("big/one", 300, 0, 0, 301)]
    type_counts = dict(
        collect_sorted(bundles.read_type_counts(large_spark, str(tmp_path)))
    )
    assert type_counts == {
        "Patient": 2,
        "Encounter": 2,
        "Practitioner": 1,
        "Observation": 300,
        "Device": 1,
    }

    parts_by_patient = defaultdict(list)
    for patient_id, _, file_name, offset, size in collect_sorted(
        DuckDbClient(tmp_path).run('FROM "index"')
    ):
        parts_by_patient[patient_id].append(
            (tmp_path / "bundles" / file_name).read_bytes()[offset : offset + size]
        )
    assert len(parts_by_patient["big/one"]) > 4
    assert {
        patient_id: json.loads(b"".join(parts))
        for patient_id, parts in parts_by_patient.items()
    } == {
        "ann": exported(ANN_PATIENT, VISIT, VISIT, DEVICE_WITHOUT_ID, PRACTITIONER),
        "big/one": exported(LARGE_PATIENT, *LARGE_PATIENT_OBSERVATIONS),
    }

    entries = collect_sorted(
        bundles.count_references(bundles.read_entries(large_spark, str(tmp_path)))
    )
    assert entries[:5] == [
        ("ann", "Device", None, None, 1, 0),
        *[("ann", "Encounter", "visit", f"{SERVER_URL}/Encounter/visit", 3, 1)] * 2,
        ("ann", "Patient", "ann", f"{SERVER_URL}/Patient/ann", 1, 0),
        ("ann", "Practitioner", "doc", f"{SERVER_URL}/Practitioner/doc", 1, 1),
    ]
    assert [(patient_id, unresolved) for patient_id, *_, unresolved in entries[5:]] == [
        ("big/one", 0)
    ] * 301


def test_references_resolve_across_parts_but_not_bundles_and_entries_shuffle_once(
    large_spark, tmp_path
):
    lines, expected = [], []
    for patient_id, size in [("big", 400), *((f"p{n}", 20) for n in range(100))]:
        lines.append(patient(patient_id))
        expected.append((patient_id, patient_id, 0, 0))
        for n in range(size):
            valid_refs = [
                f"Observation/{patient_id}-{size - 1 - n}",
                f"urn:uuid:{patient_id}-0",
                "#inside",
            ]
            extra_refs = (
                ["Observation/p7-1", "Observation/gone", "Observation/gone"]
                if n == 3
                else []
            )
            derived_from = list(map(ref, valid_refs + extra_refs))
            lines.append(
                fact(
                    "Observation",
                    f"{patient_id}-{n}",
                    "test",
                    who=patient_id,
                    derivedFrom=derived_from,
                )
            )
            expected.append(
                (
                    patient_id,
                    f"{patient_id}-{n}",
                    3 + len(extra_refs),
                    len(extra_refs[patient_id == "p7" :]),
                )
            )
    bundles.export_bundles(
        clinic.make_deliveries(large_spark, {"a.ndjson": lines}),
        str(tmp_path),
        SERVER_URL,
    )

    with stage_total(large_spark, "shuffleWriteRecords") as shuffled_records:
        reference_counts = bundles.count_references(
            bundles.read_entries(large_spark, str(tmp_path))
        )
        actual = collect_sorted(
            reference_counts,
            "patient_id",
            "resource_id",
            "n_references",
            "n_unresolved",
        )
    assert actual == sorted(expected)
    assert shuffled_records() < 4 * len(lines)


def test_export_without_patients_has_no_entries(spark, tmp_path):
    bundles.export_bundles(
        clinic.make_deliveries(spark, {"a.ndjson": [PRACTITIONER]}),
        str(tmp_path),
        SERVER_URL,
    )
    assert (
        collect_sorted(
            bundles.count_references(bundles.read_entries(spark, str(tmp_path)))
        )
        == []
    )


def test_bundle_export_overwrites_previous_export_and_is_valid_conversion_input(
    spark, tmp_path
):
    previous_deliveries = clinic.make_deliveries(spark, {"a.ndjson": [patient("gone")]})
    bundles.export_bundles(previous_deliveries, str(tmp_path / "out"), SERVER_URL)
    path_args = [
        "--source",
        clinic.write_files(tmp_path / "in", POPULATION_FILES),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["bundles", *path_args, "--server", SERVER_URL], spark) == 0
    expected = sorted(
        [
            ANN_PATIENT,
            VISIT,
            VISIT,
            DEVICE_WITHOUT_ID,
            PRACTITIONER,
            LARGE_PATIENT,
            *LARGE_PATIENT_OBSERVATIONS,
        ],
        key=lambda res: res["id"] or "",
    )
    assert read_exported_resources(spark, tmp_path / "out" / "bundles") == expected


def test_extract_writes_json_files_and_reads_only_selected_patients_parts(
    large_spark, tmp_path, capsys
):
    export_dir = tmp_path / "export"
    output_dir = tmp_path / "patients"
    bundles.export_bundles(
        clinic.make_deliveries(large_spark, POPULATION_FILES),
        str(export_dir),
        SERVER_URL,
    )
    extraction.extract_bundles(large_spark, str(export_dir), str(output_dir))
    expected = {
        "ann.json": exported(ANN_PATIENT, VISIT, VISIT, DEVICE_WITHOUT_ID, PRACTITIONER)
    }
    expected["big%2Fone.json"] = exported(LARGE_PATIENT, *LARGE_PATIENT_OBSERVATIONS)
    assert {
        path.name: json.loads(path.read_bytes()) for path in output_dir.iterdir()
    } == expected

    other_files_query = """SELECT file_name FROM "index" GROUP BY ALL HAVING min(patient_id) <> 'ann' """
    for (file_name,) in collect_sorted(DuckDbClient(export_dir).run(other_files_query)):
        (export_dir / "bundles" / file_name).write_bytes(b"")
    (output_dir / "ann.json").write_text("outdated")
    path_args = ["--export", str(export_dir), "--output", str(output_dir)]
    assert (
        main(["extract", *path_args, "--patients", "ann", "nobody", "ann"], large_spark)
        == 1
    )
    assert capsys.readouterr().out.endswith("patient_id\nnobody\n")
    assert {
        path.name: json.loads(path.read_bytes()) for path in output_dir.iterdir()
    } == expected


def test_extract_sanitizes_file_names_and_preserves_large_attachments(spark, tmp_path):
    long_id = "é" * 34
    file_stems = {"../a b_*~+": "..%2Fa%20b%5F%2A%7E%2B"} | {
        safe_id: safe_id for safe_id in ("manifest", "A-1." + "x" * 196)
    }
    file_stems[long_id] = hashlib.sha256(long_id.encode()).hexdigest()
    patients = [
        patient(
            patient_id, photo=[{"data": "A" * 25_000_000 * (patient_id == long_id)}]
        )
        for patient_id in sorted(file_stems)
    ]
    source = clinic.write_files(tmp_path / "in", {"all.json": bundle(*patients)})
    actual = queries.extract_patient_bundles(spark, source, str(tmp_path / "out"))
    assert collect_sorted(actual) == [
        (patient_id, "Patient", f"{file_stems[patient_id]}.json", 1, 1)
        for patient_id in sorted(file_stems)
    ]
    assert read_exported_resources(spark, tmp_path / "out") == patients


def test_both_exports_preserve_numeric_literals_from_bundles(spark, tmp_path):
    numbers = [
        "1.50",
        "12345678.90",
        "0.12345678901234567890123",
        "-0",
        "1E+400",
        "123456789012345678901234",
    ]
    note = json.dumps('say "2.50" \\')
    patient_json = f'{{"resourceType": "Patient", "id": "ann", "1.0": {note}, "n": [ {" , ".join(numbers)} ]}}'
    files = {
        "a.json": f'{{"entry": [{{"resource": {patient_json}}}], "total": 1.0, "resourceType": "Bundle"}}'
    }
    bulk.export_by_type(clinic.make_deliveries(spark, files), str(tmp_path))
    bundles.export_bundles(
        clinic.make_deliveries(spark, files), str(tmp_path), SERVER_URL
    )
    parse_lossless = partial(
        json.loads, parse_float=lambda text: [text], parse_int=lambda text: [text]
    )
    exported_rows = collect_sorted(
        read_resource_texts(Deliveries.from_folder(spark, str(tmp_path))), "json"
    )
    assert [parse_lossless(text) for (text,) in exported_rows] == [
        parse_lossless(patient_json)
    ] * 2


def test_field_profile_counts_values_by_path(spark):
    lines = [
        {
            "resourceType": "X",
            "a": [{"b": "z"}, {"b": "é"}, None, {"b": 1.5}],
            "c": None,
        },
        '{"a": [{"\\u0062": "\\u00e9"}, {"b": "z"}, [[]]], "resourceType": "X"}',
        {"resourceType": "X", "a": '{"b": true}'},
        {"d": False},
    ]
    resources = parse_resources(
        read_resource_texts(clinic.make_deliveries(spark, {"a.ndjson": lines}))
    )
    assert collect_sorted(fields.profile_fields(resources)) == [
        ("?", "d", "boolean", 1, 1, 1.0, None, None),
        ("X", "a", "array", 2, 2, 2 / 3, None, None),
        ("X", "a", "string", 1, 1, 1 / 3, 1, '{"b": true}'),
        ("X", "a[]", "array", 1, 1, 1 / 3, None, None),
        ("X", "a[]", "object", 5, 2, 2 / 3, None, None),
        ("X", "a[].b", "number", 1, 1, 1 / 3, None, None),
        ("X", "a[].b", "string", 4, 2, 2 / 3, 2, "z"),
        ("X", "a[][]", "array", 1, 1, 1 / 3, None, None),
        ("X", "resourceType", "string", 3, 3, 1.0, 1, "X"),
    ]


def test_manifest_and_search_total_audits_report_missing_data(spark, tmp_path):
    def make_manifest_entry(name, count=None):
        return {"url": f"https://bulk.example/files/{name}.ndjson", "count": count}

    # The truncated manifest and the error page are synthetic test data.
    files = {
        "e1/manifest.json": {
            "output": [
                make_manifest_entry("a", 2),
                make_manifest_entry("a", 3),
                make_manifest_entry("b"),
                make_manifest_entry("c", 1),
            ],
            "error": [make_manifest_entry("oops")],
        },
        "e1/a.ndjson": ["{}", " ", "broken"],
        "e1/b.ndjson": ["{}"],
        "e1/extra.ndjson": ["{}"],
        "e2/manifest.json": {"output": []},
        "e4/manifest.json": {"output": [make_manifest_entry("none", 0)]},
        "e4/none.ndjson": "",
        "e3/manifest.json": '{"output": [',
        "e3/a.ndjson": ["{}"],
        "search/ann/Condition-1.json": bundle({}, {}) | {"total": 3},
        "search/ann/Condition-2.json": bundle({}) | {"total": 9},
        "search/ann/Device-1.json": bundle({}) | {"total": 2},
        "search/ann/Device-2.json": "<html>timed out</html>",
        "search/bob/Device-2.json": bundle({}) | {"total": 1},
    }
    deliveries = Deliveries.from_folder(spark, clinic.write_files(tmp_path, files))
    assert collect_sorted(audits.manifest_findings(deliveries)) == [
        ("e1/manifest.json", "a.ndjson", 2, 2, "ok"),
        ("e1/manifest.json", "a.ndjson", 3, 2, "mismatch"),
        ("e1/manifest.json", "b.ndjson", None, 1, "no_count"),
        ("e1/manifest.json", "c.ndjson", 1, None, "missing"),
        ("e1/manifest.json", "extra.ndjson", None, 1, "unlisted"),
        ("e1/manifest.json", "oops.ndjson", None, None, "error_file"),
        ("e2/manifest.json", None, None, None, "empty"),
        ("e3/manifest.json", None, None, None, "unreadable"),
        ("e4/manifest.json", "none.ndjson", 0, 0, "ok"),
    ]
    assert collect_sorted(queries.reconcile_search_totals(spark, str(tmp_path))) == [
        ("ann", "Condition", 2, 0, 3, 3, True),
        ("ann", "Device", 2, 1, 1, 2, False),
        ("bob", "Device", 1, 0, 1, None, None),
    ]
    assert (
        main(
            [
                "reconcile",
                "--source",
                str(tmp_path),
                "--results",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 1
    )
    assert DuckDbClient(tmp_path / "out").run("FROM search_completeness").num_rows == 3
