"""Test that reading raw files of any size gives the same results as reading the landing tables.

All malformed and oversized input is synthetic.
"""

from __future__ import annotations

import io
import json
import random
import tracemalloc

import pytest

from chartloom.conversion.queries import source_file_ledger
from chartloom.conversion.resources import parse_resources, read_resource_texts
from chartloom.exports.fields import profile_fields
from chartloom.operators.sizes import fits_broadcast
from chartloom.sources import bundle_index
from chartloom.sources.deliveries import Deliveries
from chartloom.sources.text_files import TextFiles
from tests import clinic
from tests.clinic import bundle, fact, patient
from tests.support import collect_sorted

PATIENT_JSON = json.dumps(
    patient("ann", name=[{"text": 'Zoë "]}" \\'}], weight=-1.50e-3), ensure_ascii=False
)
ENTRY_JSON = f'{{"resource":{PATIENT_JSON}}}'
EDGE_CASE_FILES = {
    "pretty.json": json.dumps(
        bundle(patient("a"), None, bundle(patient("inner")), patient("b")), indent=2
    ),
    "type-last.json": f' {{"entry" : [ 7, {{}}, {{"resource": 5}},{ENTRY_JSON} ], "resourceType": "Bundle"}}\n',
    "escaped.json": f'{{"resourceType": "\\u0042undle", "\\u0065ntry": [{{"r\\u0065source": {PATIENT_JSON}}}]}}',
    "twice.json": f'{{"resourceType": "Bundle", "entry": [{{"resource": {{}}}}], "entry": [{ENTRY_JSON}]}}',
    "bare.json": PATIENT_JSON,
    "list.json": json.dumps(
        {"resourceType": "List", "id": "l", "entry": [{"resource": patient("no")}]}
    ),
    "no-entries.json": json.dumps(bundle()),
    "odd-entry.json": '{"resourceType": "Bundle", "entry": "none"}',
    "cut-off.json": json.dumps(bundle(patient("a"), patient("b")))[:-9],
    "trailing.json": json.dumps(bundle(patient("a"))) + " {}",
    "comma.json": f'{{"resourceType": "Bundle", "entry": [{{"resource": {PATIENT_JSON}}},]}}',
    "not-a-number.json": '{"resourceType": "Bundle", "total": NaN, "entry": [{"resource": {}}]}',
    "array.json": f"[{PATIENT_JSON}]",
}


def parse_with_index(text: bytes, chunk_bytes: int = 200):
    """Return the indexed resources keyed by position, or None if the text is not a valid JSON object."""
    chunks = list(bundle_index.index_resources(io.BytesIO(text), chunk_bytes))
    spans = (
        span
        for chunk in chunks
        if chunk.attempt == chunks[-1].attempt
        for span in chunk.places
    )
    return (
        None
        if chunks[-1].fault
        else {pos: json.loads(text[start:stop]) for pos, start, stop in spans}
    )


def parse_whole_document(text: bytes):
    try:
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(document, dict) or document.get("resourceType") != "Bundle":
        return {1: document} if isinstance(document, dict) else None
    entries = document["entry"] if isinstance(document.get("entry"), list) else []
    resources = (
        entry.get("resource") if isinstance(entry, dict) else None for entry in entries
    )
    return {
        pos: resource
        for pos, resource in enumerate(resources, 1)
        if resource is not None
    }


@pytest.mark.parametrize("read_bytes", [1, 7, 4096])
def test_index_matches_whole_document_parser_on_fuzzed_input(monkeypatch, read_bytes):
    monkeypatch.setattr(bundle_index, "_READ_BYTES", read_bytes)
    rng = random.Random(read_bytes)
    texts = list(EDGE_CASE_FILES.values())
    for text in rng.choices(texts, k=2000):
        offset = rng.randrange(len(text))
        texts.append(
            text[:offset]
            + rng.choice(["", *'{}[]",:\\ 1e.'])
            + text[offset + rng.randrange(3) :]
        )
    for text in map(str.encode, texts):
        assert parse_with_index(text) == parse_whole_document(text), text


@pytest.mark.parametrize("damage", [b"", b"?"])
def test_indexing_peak_memory_is_small_fraction_of_file_size(damage):
    entry = json.dumps({"resource": patient("ann", text="x" * 4000)}).encode()
    file = io.BytesIO(
        b'{"resourceType": "Bundle", "entry": ['
        + damage
        + b",".join([entry] * 16_000)
        + b"]}"
    )
    tracemalloc.start()
    resource_count = sum(
        len(chunk.places) for chunk in bundle_index.index_resources(file, 2**20)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        resource_count == (0 if damage else 16_000) and peak < len(entry) * 16_000 / 10
    )


def test_streamed_and_whole_file_reads_return_same_resources(spark, tmp_path):
    folder = clinic.write_files(tmp_path, EDGE_CASE_FILES)

    def collect_resources(deliveries):
        rows = (
            parse_resources(read_resource_texts(deliveries))
            .drop("doc")
            .toArrow()
            .to_pylist()
        )
        decoded_rows = (
            row | {"json": row["malformed"] or json.loads(row["json"])} for row in rows
        )
        return sorted(decoded_rows, key=lambda row: (row["file_path"], row["pos"]))

    streamed = Deliveries.from_folder(spark, folder, largest_body=0)
    assert streamed.files.isEmpty() and collect_sorted(
        streamed.source_paths()
    ) == sorted(zip(EDGE_CASE_FILES))
    assert collect_resources(streamed) == collect_resources(
        clinic.make_deliveries(spark, EDGE_CASE_FILES)
    )
    raw_lines_df = streamed.lines.where("file_path = 'type-last.json'")
    assert collect_sorted(raw_lines_df, "line_no", "line_text") == [
        (3, "5"),
        (4, PATIENT_JSON),
    ]


def test_oversized_attachment_or_number_does_not_drop_bundle_entries(spark, tmp_path):
    ann = patient("ann", photo=[{"data": "A" * 25_000_000}])
    content = json.dumps(bundle(ann, fact("Device", "d", "x", n=7)))
    files = {"ann.json": content.replace('"n": 7', f'"n": {"7" * 5000}')}
    folder = clinic.write_files(tmp_path, files)
    assert collect_sorted(source_file_ledger(spark, folder), "resources", "loaded") == [
        (2, 2)
    ]
    whole_file_df = parse_resources(
        read_resource_texts(Deliveries.from_folder(spark, folder, largest_body=2**30))
    )
    assert collect_sorted(
        whole_file_df.selectExpr("resource_id", "length(json) div 5000")
    ) == [("ann", 5000), ("d", 1)]


def test_excessive_nesting_and_forged_end_markers_are_flagged_without_failing_job(
    spark,
):
    shallow_json = json.dumps(bundle(patient("ann"), patient("bob", n=7)))
    deep_json = shallow_json.replace('"n": 7', '"n": ' + "[" * 2000 + "]" * 2000)
    suffixes = [',{"is_end_mark":true}]} junk', ',{"end_mark":1}]} junk', ",{}]}"]
    files = {
        "deep.json": deep_json,
        "forged.ndjson": [PATIENT_JSON + suffix for suffix in suffixes],
    }
    resources_df = parse_resources(
        read_resource_texts(clinic.make_deliveries(spark, files))
    )
    assert collect_sorted(resources_df, "malformed") == [(True,)] * 4
    assert profile_fields(resources_df).isEmpty()


def test_large_hidden_file_is_split_across_tasks_and_preserves_line_numbers(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    lines = [
        "a" * 96,
        "b" * 100,
        "",
        "",
        "é" * 180,
        "c\r",
        *["d" * 49] * 7,
        "no break at the end",
    ]
    files = TextFiles.below(
        session,
        clinic.write_files(tmp_path, {"_x.ndjson": "\ufeff" + "\n".join(lines)}),
    )
    lines_df = files.lines().selectExpr(
        "line_no", "line_text", "spark_partition_id() AS task"
    )
    rows = collect_sorted(lines_df)
    assert [row[:2] for row in rows] == list(enumerate(lines, 1))
    assert len({task for *_, task in rows}) > 3
    assert not fits_broadcast(lines_df) and not any(
        name.endswith("ndjson") for name in lines_df.inputFiles()
    )


def test_unrelated_text_files_in_export_directories_are_ignored(spark, tmp_path):
    names = [
        "bundles/part-notes.txt",
        "bundles/part-00000.txt",
        "resource_type=X/part-1.txt",
        "a.ndjson",
    ]
    deliveries = Deliveries.open(
        spark, clinic.write_files(tmp_path, dict.fromkeys(names, "{}"))
    )
    assert collect_sorted(deliveries.source_paths()) == [("a.ndjson",)]
    assert collect_sorted(read_resource_texts(deliveries)) == [("a.ndjson", 1, "{}")]
