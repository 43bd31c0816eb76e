"""Export a population as one self-contained Bundle per patient, and read the export back.

Every Bundle is written as text with one line per entry, regardless of its size. The lines are sorted and
range-partitioned evenly, and each task writes one part file under `bundles`. Concatenating the part files in
numeric order yields the Bundles in sequence. The `index` table maps each patient to their byte ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.conversion.resources import (
    LOAD_ORDER,
    parse_resources,
    read_resource_texts,
    select_resources,
)
from chartloom.functions.bundle_lines import (
    CLOSING_LINE,
    format_entry_line,
    extract_entry_json,
    is_bundle_start,
    extract_resource_json,
)
from chartloom.functions.literals import literal, is_in, translate
from chartloom.functions.references import (
    extract_nested_references,
    extract_nested_targets,
    reference_key,
    reference_text,
)
from chartloom.functions.text import parse_json_text, strip
from chartloom.operators.frames import exprs, literal_table, union_all
from chartloom.operators.joins import lookup
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.filesystem import create_overwrite_writer, with_part_file_prefix
from chartloom.runtime.scratch import materialize
from chartloom.schemas.fhir import (
    CLINICAL_TYPES,
    REFERENCE,
    RESOURCE_SCHEMAS,
    SHARED_TYPES,
)
from chartloom.sources.database import Database
from chartloom.sources.deliveries import BUNDLE_PART_PREFIX, Deliveries

_PATIENT, _CLINICAL, _SHARED, _CLOSING = range(4)
_LINE_ORDER = ("patient_id", "section", *LOAD_ORDER)
_CONTENT_COLUMNS = (*LOAD_ORDER, "resource_type", "resource_id", "resource")
_PART_WINDOW = "PARTITION BY part ORDER BY place"


def _deduplicate_by_key(
    resources: DataFrame, key: str, agg_func: str, columns: tuple[str, ...]
) -> DataFrame:
    """Keep the first (`agg_func` is min_by) or last (max_by) record per key, in load order."""
    aggregates = (
        f"{agg_func}({column}, struct({', '.join(LOAD_ORDER)})) AS {column}"
        for column in columns
    )
    return (
        resources.where("resource_id IS NOT NULL")
        .groupBy(*exprs(key))
        .agg(*exprs(*aggregates))
    )


def _select_bundle_resources(deliveries: Deliveries) -> DataFrame:
    """Select candidate Bundle resources with their section, patient id and referenced shared `targets`."""
    types_with_patient = (
        name for name, fields in RESOURCE_SCHEMAS.items() if "patient" in fields
    )
    patient_ref = f"if({is_in('resource_type', types_with_patient)}, doc.patient, doc.subject).reference"
    section_by_type = {"Patient": _PATIENT, **dict.fromkeys(SHARED_TYPES, _SHARED)}
    reference_fields = {"subject": REFERENCE, "patient": REFERENCE}
    return (
        select_resources(
            read_resource_texts(deliveries),
            (*CLINICAL_TYPES, *SHARED_TYPES),
            reference_fields,
        )
        .selectExpr("*", f"{reference_text(patient_ref)} AS pointer")
        .selectExpr(
            *LOAD_ORDER,
            "resource_type",
            "resource_id",
            f"{reference_key('pointer')} AS patient_id",
            "json AS resource",
            f"{extract_nested_targets('json', SHARED_TYPES)} AS targets",
            f"{translate('resource_type', section_by_type, _CLINICAL)} AS section",
        )
    )


def build_bundle_entries(deliveries: Deliveries) -> DataFrame:
    """Return one row per `patient_id` and entry; `resource` is null for a missing shared resource.

    A Bundle contains the last loaded Patient record, all of the patient's encounters and clinical facts
    regardless of status, and the first loaded record of each shared resource they reference. References inside
    shared resources are not followed.
    """
    resources = materialize(
        _select_bundle_resources(deliveries),
        "resources",
        partition_by=["section"],
        compact=True,
    )
    patients, clinical, shared = (
        resources.where(f"section = {n}") for n in (_PATIENT, _CLINICAL, _SHARED)
    )
    patient_ids = patients.selectExpr("resource_id AS patient_id").distinct()
    patient_entries = union_all(
        [
            _deduplicate_by_key(
                patients,
                "resource_id AS patient_id",
                "max_by",
                (*_CONTENT_COLUMNS, "targets", "section"),
            ),
            lookup(clinical, patient_ids, ["patient_id"], "left_semi"),
        ]
    )
    targets = materialize(
        patient_entries.selectExpr(
            "patient_id", "explode(targets) AS target"
        ).distinct(),
        "targets",
    )
    shared_refs = targets.selectExpr("*", f"{_SHARED} AS section")
    deduped_shared = _deduplicate_by_key(
        shared,
        "resource_type || '/' || resource_id AS target",
        "min_by",
        _CONTENT_COLUMNS,
    )
    return union_all(
        [patient_entries, lookup(shared_refs, deduped_shared, ["target"])]
    ).select("patient_id", "section", *_CONTENT_COLUMNS)


def _write_parts(entries: DataFrame, output: str, server: str) -> None:
    full_url = f"{literal(server.rstrip('/'))} || '/' || resource_type || '/' || resource_id AS full_url"
    line = format_entry_line(f"section = {_PATIENT}", "full_url", "resource")
    patients = entries.where(f"section = {_PATIENT}")
    lines = union_all(
        [
            entries.selectExpr("*", full_url).selectExpr(
                *_LINE_ORDER, f"{line} AS line"
            ),
            patients.selectExpr(
                "patient_id", f"{_CLOSING} AS section", f"{CLOSING_LINE} AS line"
            ),
        ]
    )
    sorted_lines = lines.orderBy(*_LINE_ORDER).selectExpr("make_valid_utf8(line)")
    with_part_file_prefix(
        create_overwrite_writer(sorted_lines), BUNDLE_PART_PREFIX
    ).text(f"{output}/bundles")


def _read_parts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.text(f"{output}/bundles", lineSep="\n")


def _with_byte_offsets(text_df: DataFrame, parts: DataFrame) -> DataFrame:
    """Return each `line` of the part files with its `first_byte` offset, joined to `parts` on `file_name`.

    `own` is the patient id of the most recent Bundle started in the same part file, if any. Bundles are sorted
    by patient, so this is the running maximum of the patient id. The result is partitioned by `part`.
    """
    start_patient_id = f"if({is_bundle_start('value')}, {parse_json_text(extract_resource_json('value'), 'id string')}.id, NULL)"
    lines = text_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_size",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        f"{start_patient_id} AS opener",
        "octet_length(value) + 1L AS bytes",
        "value AS line",
    )
    running_window = f"OVER ({_PART_WINDOW} ROWS UNBOUNDED PRECEDING)"
    full_window = f"OVER ({_PART_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    # Hash partitioning would cause skew: some tasks would get no part file, others too many to sort in memory.
    num_partitions = len(text_df.inputFiles()) or 1
    repartitioned = lines.join(parts.hint("broadcast"), "file_name").repartitionById(
        num_partitions, "part"
    )
    return repartitioned.selectExpr(
        "*",
        f"max(opener) {running_window} AS own",
        f"max(opener) {full_window} AS last_opener",
        f"sum(bytes) {running_window} - bytes AS first_byte",
    )


def _build_byte_range_index(text_df: DataFrame) -> DataFrame:
    """Build the `index` table in a single pass over the part files."""
    file_names = sorted(
        (uri.rpartition("/")[2] for uri in text_df.inputFiles()),
        key=lambda name: (len(name), name),
    )
    parts = literal_table(
        text_df.sparkSession,
        enumerate(file_names, 1),
        {"part": "int", "file_name": "string"},
    )
    range_starts = _with_byte_offsets(text_df, parts).where(
        "opener = own OR first_byte = 0"
    )
    byte_ranges = range_starts.selectExpr(
        "*", f"lead(first_byte) OVER ({_PART_WINDOW}) AS next_byte"
    )
    # A byte range that does not start a Bundle continues the last range of an earlier part file. There is only
    # one part file per export task, so all ranges of these two kinds fit in a single window partition.
    partition_key = "if(own IS NULL OR next_byte IS NULL, 0, part)"
    forward_filled_id = f"max(own) OVER (PARTITION BY {partition_key} ORDER BY part, first_byte ROWS UNBOUNDED PRECEDING)"
    return byte_ranges.selectExpr(
        f"coalesce(own, {forward_filled_id}) AS patient_id",
        "part",
        "file_name",
        "first_byte",
        "coalesce(next_byte, file_size) - first_byte AS bytes",
    )


def _count_entries(entries: DataFrame) -> dict[str, DataFrame]:
    """Count entries per patient (`sizes`) and per resource type (`census`) in a single pass."""
    aggregates = exprs(
        f"count_if(section = {_CLINICAL}) AS n_clinical",
        f"count_if(section = {_SHARED} AND pos IS NOT NULL) AS n_shared",
        "count_if(pos IS NULL) AS n_missing",
        "count(pos) AS n_entries",
        "grouping(patient_id) = 1 AS per_type",
    )
    grouped = entries.groupingSets(
        [["patient_id"], ["resource_type"]], "patient_id", "resource_type"
    )
    counts = materialize(grouped.agg(*aggregates), "counts")
    type_counts = counts.where("per_type AND n_entries > 0")
    return {
        "sizes": counts.where("NOT per_type").drop("resource_type", "per_type"),
        "census": type_counts.selectExpr("resource_type", "n_entries AS resources"),
    }


def export_bundles(deliveries: Deliveries, output: str, server: str) -> DataFrame:
    """Write every patient's Bundle, overwriting any previous export, and return the entry counts per patient.

    Each entry with an id gets a `fullUrl` on `server`. The `index` table has columns (patient_id, part,
    file_name, first_byte, bytes). Concatenating a patient's byte ranges in `part` order yields their Bundle.
    """
    entries = build_bundle_entries(deliveries)
    spark = entries.sparkSession
    output_db = Database(entries.sparkSession, output)

    def write_bundles() -> None:
        _write_parts(entries.where("pos IS NOT NULL"), output, server)
        output_db.write("index", _build_byte_range_index(_read_parts(spark, output)))

    run_concurrently(
        spark, [write_bundles, lambda: output_db.write_all(_count_entries(entries))]
    )
    return output_db["sizes"]


def read_type_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return an export's entry counts per resource type, in descending order."""
    type_counts = Database(spark, output)["census"]
    return type_counts.orderBy(type_counts.resources.desc(), "resource_type")


def read_entries(spark: SparkSession, output: str) -> DataFrame:
    """Return (patient_id, part, first_byte, full_url, json, at_edge) for every entry of an export.

    The index provides the patient id for the start of each part file. `at_edge` flags the last Bundle started
    in a part file; only those Bundles can span multiple part files.
    """
    first_ranges = Database(spark, output)["index"].where("first_byte = 0")
    parts = first_ranges.selectExpr("file_name", "part", "patient_id AS carried")
    lines = _with_byte_offsets(_read_parts(spark, output), parts).where(
        f"line <> {CLOSING_LINE}"
    )
    return lines.selectExpr(
        "coalesce(own, carried) AS patient_id",
        "part",
        "first_byte",
        f"{parse_json_text(extract_entry_json('line'), 'fullUrl string')}.fullUrl AS full_url",
        f"{extract_resource_json('line')} AS json",
        "own IS NULL OR own = last_opener AS at_edge",
    )


def _resolve_within_parts(entries: DataFrame) -> DataFrame:
    """Return one row per entry, with its id as `key`, plus one per reference unresolved within its part file.

    Only entry rows have `details`. `is_open` flags unresolved references and the entries that contain them. Both
    windows are partitioned by `part`, so the output of `read_entries` needs no additional shuffle.
    """
    references = (
        f"transform({extract_nested_references('json')}, pointer -> {strip('pointer')})"
    )
    keys = f"array_compact(transform({references}, pointer -> {reference_key('pointer')})) AS keys"
    details = "if(nth = 0, struct(resource_type, full_url, n_references, at_edge), NULL) AS details"
    entry_key_columns = ("part", "first_byte", "patient_id")
    return (
        parse_resources(entries)
        .selectExpr(
            *entry_key_columns,
            "resource_type",
            "resource_id",
            "full_url",
            "at_edge",
            keys,
        )
        .selectExpr("*", "bigint(size(keys)) AS n_references")
        .selectExpr(
            "*", "posexplode_outer(concat(array(resource_id), keys)) AS (nth, key)"
        )
        .selectExpr(*entry_key_columns, "key", details)
        .selectExpr(
            "*", "count(details) OVER (PARTITION BY key, patient_id, part) AS holders"
        )
        .where("details IS NOT NULL OR holders = 0")
        .selectExpr(
            *entry_key_columns,
            "key",
            "details",
            "count(*) OVER (PARTITION BY first_byte, part) > 1 AS is_open",
        )
    )


def count_references(entries: DataFrame) -> DataFrame:
    """For each row of `read_entries`, count its references and how many do not resolve within its Bundle.

    Most references resolve within the same part file. Only the rest are joined, and only against the entries
    of Bundles that may span multiple part files. There is at most one such Bundle per part file.
    """
    entries_and_refs = materialize(
        _resolve_within_parts(entries), "entries", compact=True
    )
    boundary_keys = (
        entries_and_refs.where("details.at_edge")
        .selectExpr("patient_id", "key", "true AS is_held")
        .distinct()
    )
    aggregates = exprs(
        "max(key) FILTER (WHERE details IS NOT NULL) AS key",
        "max(details) AS details",
        "count_if(details IS NULL AND is_held IS NULL) AS n_unresolved",
    )
    joined = lookup(
        entries_and_refs.where("is_open"), boundary_keys, ["patient_id", "key"]
    )
    count_dfs = [
        joined.groupBy("first_byte", "part", "patient_id").agg(*aggregates),
        entries_and_refs.where("NOT is_open").selectExpr("*", "0L AS n_unresolved"),
    ]
    return union_all(count_dfs).selectExpr(
        "patient_id",
        "details.resource_type",
        "key AS resource_id",
        "details.full_url",
        "details.n_references",
        "n_unresolved",
    )
