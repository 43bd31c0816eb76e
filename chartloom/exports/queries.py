"""Audit and export queries over a folder of landing tables or raw files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.conversion.resources import parse_resources, read_resource_texts
from chartloom.exports import audits, bulk, bundles, extraction, fields
from chartloom.plans.deliveries import reconcile_exports
from chartloom.runtime.scratch import new_scratch_path
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries

START_OF_2020 = datetime(2020, 1, 1, tzinfo=UTC)
# Default base URL for exported resources when the caller does not specify a server.
EXAMPLE_SERVER = "https://ehr.example/r4"


def _resources(spark: SparkSession, folder: str) -> DataFrame:
    return parse_resources(read_resource_texts(Deliveries.open(spark, folder)))


def resource_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered resources and their missing and duplicate ids per type, including unmapped types."""
    return audits.census(_resources(spark, folder))


def profile_source_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the paths and JSON types of each resource type, with frequencies and string value statistics."""
    return fields.profile_fields(_resources(spark, folder))


def missing_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find practitioners, organizations, locations and medications that are referenced but were not delivered."""
    return audits.find_dangling_references(_resources(spark, folder))


def reconcile_search_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each server search's entry count across all pages matches its declared total."""
    return audits.search_completeness(Deliveries.open(spark, folder).files)


def reconcile_manifests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile each bulk export's files against its manifest, and save the results with a status per export."""
    return reconcile_exports(
        Deliveries.open(spark, folder), Database.for_output(spark, output)
    )


def export_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of lines received for each bulk export and whether it is complete."""
    return audits.summarise_export_completeness(
        audits.manifest_findings(Deliveries.open(spark, folder))
    )


def bulk_export_by_type(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export resources changed since the start of 2020 as NDJSON, and count exported and skipped ones per type."""
    deliveries = Deliveries.open(spark, folder)
    return bulk.export_by_type(
        deliveries, output or new_scratch_path(spark, "export"), since=START_OF_2020
    )


def export_patient_bundles(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    server: str = EXAMPLE_SERVER,
) -> DataFrame:
    """Write one self-contained Bundle per patient, and count the included and missing resources of each."""
    output = output or new_scratch_path(spark, "export")
    return bundles.export_bundles(Deliveries.open(spark, folder), output, server)


def verify_exported_bundles(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    server: str = EXAMPLE_SERVER,
) -> DataFrame:
    """Export the Bundles, read them back, and count each entry's references that do not resolve in its Bundle."""
    output = output or new_scratch_path(spark, "export")
    bundles.export_bundles(Deliveries.open(spark, folder), output, server)
    return bundles.count_references(bundles.read_entries(spark, output))


def extract_patient_bundles(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    server: str = EXAMPLE_SERVER,
) -> DataFrame:
    """Extract the export into one .json file per patient, then read each back and count its resources by type."""
    export_path = new_scratch_path(spark, "export")
    output = output or new_scratch_path(spark, "patients")
    bundles.export_bundles(Deliveries.open(spark, folder), export_path, server)
    extraction.extract_bundles(spark, export_path, output)
    extracted_texts = read_resource_texts(
        Deliveries.from_folder(spark, output), keep_digits=False
    )
    return extraction.summarise_extracted_files(parse_resources(extracted_texts))
