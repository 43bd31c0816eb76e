"""Incremental record extraction that skips files already parsed by a previous release.

A record depends only on its source file and the parsing logic, never on other files or the vocabulary.
"""

from __future__ import annotations

import hashlib
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from chartloom.conversion.records import extract_records
from chartloom.conversion.resources import read_resource_texts
from chartloom.operators.frames import exprs
from chartloom.operators.joins import lookup
from chartloom.runtime.scratch import materialize
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries

FINGERPRINTS_TABLE = "etl_fingerprints"

_PARSING_PACKAGES = ("conversion", "functions", "schemas")


def _hash_extraction_code(spark: SparkSession) -> str:
    """Return a hash of the Spark version and the source code that parses JSON into records."""
    digest = hashlib.sha256(spark.version.encode())
    for package in _PARSING_PACKAGES:
        for module in sorted(
            files(f"chartloom.{package}").iterdir(), key=lambda entry: entry.name
        ):
            if module.is_file():
                digest.update(module.read_bytes())
    return digest.hexdigest()


def fingerprints(deliveries: Deliveries) -> DataFrame:
    """Return (file_path, texts, checksum, rules), a fingerprint of each file's content and the parsing code."""
    line_hashes = deliveries.lines.selectExpr(
        "file_path", "xxhash64('line', line_no, line_text) AS hash"
    )
    body_hashes = deliveries.source_files.selectExpr(
        "file_path", "xxhash64('body', body) AS hash"
    )
    aggregates = exprs(
        "count(*) AS texts", "sum(CAST(hash AS decimal(20))) AS checksum"
    )
    file_checksums = (
        line_hashes.union(body_hashes).groupBy("file_path").agg(*aggregates)
    )
    return file_checksums.selectExpr(
        "*", f"'{_hash_extraction_code(line_hashes.sparkSession)}' AS rules"
    )


def _parse_deliveries(deliveries: Deliveries) -> DataFrame:
    return extract_records(read_resource_texts(deliveries, keep_digits=False))


def extract_records_incrementally(
    deliveries: Deliveries, current_fingerprints: DataFrame, previous_release: Database
) -> DataFrame:
    """Extract the records of all `deliveries`, parsing only new or changed files.

    `current_fingerprints` is the result of `fingerprints(deliveries)`. Files with the same fingerprint in
    `previous_release` have their records copied from it.
    """
    if (
        FINGERPRINTS_TABLE not in previous_release
        or "etl_records" not in previous_release
    ):
        return _parse_deliveries(deliveries)
    previous_fingerprints = previous_release[FINGERPRINTS_TABLE]
    changed_paths = materialize(
        current_fingerprints.join(
            previous_fingerprints, current_fingerprints.columns, "left_anti"
        ).select("file_path"),
        "fresh-paths",
    )
    if not changed_paths.where("file_path IS NULL").isEmpty():
        # Rows with a null path cannot be selected by path, so fall back to a full parse.
        return _parse_deliveries(deliveries)
    stale_paths = materialize(
        previous_fingerprints.join(
            current_fingerprints, current_fingerprints.columns, "left_anti"
        ).select("file_path"),
        "stale-paths",
    )
    parsed_records = _parse_deliveries(deliveries.only(changed_paths))
    stored_records = previous_release.spark.read.schema(parsed_records.schema).parquet(
        previous_release.path("etl_records")
    )
    unchanged_records = lookup(
        stored_records.where("file_path IS NOT NULL"),
        stale_paths,
        ["file_path"],
        "left_anti",
    )
    return parsed_records.unionByName(unchanged_records)
