"""Ingest, stage and reconcile deliveries before conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.conversion.records import LINEAGE_COLUMNS
from chartloom.conversion.resources import (
    LOAD_ORDER,
    parse_resources,
    read_resource_texts,
)
from chartloom.exports import audits
from chartloom.runtime.scratch import materialize
from chartloom.sources.database import Database, get_table_or_empty
from chartloom.sources.deliveries import Deliveries


def ingest_new_files(folder: str, landing_db: Database) -> DataFrame:
    """Append new raw files under `folder` to the landing tables and return their paths.

    A file is recorded in `landed_files` only after its rows are written. If a run is interrupted in between,
    the next run appends only the missing rows, so downstream streaming readers see each line exactly once.
    """
    spark = landing_db.spark
    landed_files = get_table_or_empty(spark, landing_db, "landed_files")
    raw_deliveries = Deliveries.from_folder(spark, folder, seen=landed_files)
    new_paths = materialize(
        raw_deliveries.all_paths().join(landed_files, "file_path", "left_anti"), "paths"
    )
    if not new_paths.isEmpty():
        incoming = raw_deliveries.only(new_paths)
        existing = Deliveries.from_tables(spark, landing_db.folder).only(new_paths)
        landing_db.append(
            "export_lines",
            incoming.lines.join(existing.lines, ["file_path", "line_no"], "left_anti"),
        )
        landing_db.append(
            "json_files", incoming.files.join(existing.files, "file_path", "left_anti")
        )
        landing_db.append("landed_files", new_paths)
    return new_paths


def stage_resources(deliveries: Deliveries, output: Database) -> DataFrame:
    """Overwrite the `resources` table with all delivered resources and their JSON, and return it.

    Lines and files that are not JSON objects are flagged as `malformed` and also written to `quarantine`
    with their source location and raw text.
    """
    parsed_df = parse_resources(read_resource_texts(deliveries))
    resources_df = output.write(
        "resources", parsed_df.select(*LINEAGE_COLUMNS, "malformed", "json")
    )
    output.write(
        "quarantine",
        resources_df.where("malformed").selectExpr(*LOAD_ORDER, "json AS text"),
    )
    return resources_df


def reconcile_exports(deliveries: Deliveries, output: Database) -> DataFrame:
    """Overwrite `manifest_findings` (per file) and `export_completeness` (per export), and return the findings."""
    findings_df = output.write(
        "manifest_findings", audits.manifest_findings(deliveries)
    )
    output.write(
        "export_completeness", audits.summarise_export_completeness(findings_df)
    )
    return findings_df
