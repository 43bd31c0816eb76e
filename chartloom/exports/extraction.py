"""Extract patient records from a Bundle export into one standalone `.json` file per patient.

The export's index lists the byte ranges of each Bundle. Only those ranges are read, and they are copied verbatim
in chunks of a few megabytes, so the job is not limited by the size of the export or of any single record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.frames import exprs, union_all
from chartloom.operators.joins import among
from chartloom.runtime.filesystem import Location
from chartloom.runtime.scratch import materialize
from chartloom.runtime.stores import can_open, open_filesystem, plan_tasks
from chartloom.runtime.workers import ship_library
from chartloom.sources.database import Database

_CHUNK_BYTES = 2**22
_MAX_STEM_LENGTH = 200
# These filesystems expose partially written files. Object stores make a file visible only once it is closed.
_NON_ATOMIC_FILESYSTEMS = ("local", "hdfs")


def encode_file_name(patient_id: str) -> str:
    """Build a file name by percent-encoding the id, falling back to its SHA-256 if the result is too long.

    Only letters, digits, '-' and '.' are left unescaped.
    """
    escaped = f"replace(replace(replace(url_encode({patient_id}), '+', '%20'), '*', '%2A'), '_', '%5F')"
    return f"if(length({escaped}) > {_MAX_STEM_LENGTH}, sha2({patient_id}, 256), {escaped}) || '.json'"


def _read_chunks(
    source_fs: fs.FileSystem, byte_ranges: Iterable[dict]
) -> Iterator[bytes]:
    for byte_range in byte_ranges:
        start = byte_range["first_byte"]
        stop = byte_range["first_byte"] + byte_range["bytes"]
        with source_fs.open_input_file(byte_range["file_name"]) as part_file:
            if part_file.size() < stop:
                raise OSError(
                    f"{byte_range['file_name']} is shorter than the export's index says"
                )
            for offset in range(start, stop, _CHUNK_BYTES):
                yield part_file.read_at(min(_CHUNK_BYTES, stop - offset), offset)


def _write_atomically(
    target_fs: fs.SubTreeFileSystem, file_name: str, chunks: Iterable[bytes]
) -> None:
    """Write a file atomically, so a failed or duplicate task never leaves partial output under the final name."""
    staging_name = (
        f".{uuid4().hex}.partial"
        if target_fs.base_fs.type_name in _NON_ATOMIC_FILESYSTEMS
        else file_name
    )
    with target_fs.open_output_stream(staging_name, compression=None) as file:
        for chunk in chunks:
            file.write(chunk)
    if staging_name != file_name:
        target_fs.move(staging_name, file_name)


def extract_bundles(
    spark: SparkSession,
    export_path: str,
    output: str,
    patients: DataFrame | None = None,
) -> DataFrame:
    """Write the Bundle of each `patient_id` in `patients` (default: all) to a separate file in `output`.

    A patient's existing file is overwritten; other files are left in place. Returns (patient_id, file_name, size),
    with nulls for ids missing from the export. Ids that differ only in case require a case-sensitive filesystem.
    """
    source_uri, target_uri = (
        Location(spark, folder).uri() for folder in (f"{export_path}/bundles", output)
    )
    if not (can_open(source_uri) and can_open(target_uri)):
        raise OSError(
            f"files can be extracted only between stores that PyArrow opens: {source_uri}, {target_uri}"
        )
    index = Database(spark, export_path)["index"]
    filtered_index = (
        index if patients is None else among(index, patients, ["patient_id"])
    )
    byte_ranges = "sort_array(collect_list(struct(part, file_name, first_byte, bytes))) AS stretches"
    bundles = filtered_index.groupBy("patient_id").agg(
        *exprs("sum(bytes) AS size", byte_ranges)
    )
    bundles = materialize(
        bundles.selectExpr("*", f"{encode_file_name('patient_id')} AS file_name"),
        "wanted",
    )

    def copy_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs = open_filesystem(source_uri)
        target_fs = open_filesystem(target_uri)
        for batch in batches:
            for bundle in batch.to_pylist():
                _write_atomically(
                    target_fs,
                    bundle["file_name"],
                    _read_chunks(source_fs, bundle["stretches"]),
                )
            yield batch.select(["patient_id", "file_name", "size"])

    ship_library(spark)
    Location(spark, output).make_folder()
    repartitioned = bundles.repartition(plan_tasks(bundles)[0])
    extracted = materialize(
        repartitioned.mapInArrow(
            copy_bundles, "patient_id string, file_name string, size bigint"
        ),
        "extracted",
    )
    if patients is None:
        return extracted
    missing_patients = (
        patients.select("patient_id")
        .distinct()
        .join(extracted, "patient_id", "left_anti")
    )
    return union_all([extracted, missing_patients])


def summarise_extracted_files(resources: DataFrame) -> DataFrame:
    """Count `entries` and `distinct_ids` per extracted file and resource type, with the file's patient id."""
    grouped_by_id = resources.groupBy("file_path", "resource_type", "resource_id")
    counts = exprs("sum(n) AS entries", "count(resource_id) AS distinct_ids")
    first_entry = "min(first) OVER (PARTITION BY file_path) AS opener"
    key_columns = (
        "opener.resource_id AS patient_id",
        "resource_type",
        "file_path AS file_name",
    )
    return (
        grouped_by_id.agg(*exprs("count(*) AS n", "min(pos) AS pos"))
        .groupBy("file_path", "resource_type")
        .agg(*counts, *exprs("min(struct(pos, resource_id)) AS first"))
        .selectExpr("*", first_entry)
        .selectExpr(*key_columns, "entries", "distinct_ids")
    )
