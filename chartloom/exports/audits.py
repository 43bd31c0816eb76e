"""Completeness checks for deliveries, needed because an incomplete delivery converts without errors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.conversion.resources import parse_objects
from chartloom.functions.literals import is_in
from chartloom.functions.references import extract_nested_targets
from chartloom.functions.text import base_name, folder_name, is_not_blank
from chartloom.operators.frames import exprs, union_all
from chartloom.operators.joins import lookup
from chartloom.operators.numbering import number_rows
from chartloom.schemas.fhir import SHARED_TYPES
from chartloom.sources.deliveries import Deliveries

_MANIFEST_SCHEMA = {
    "output": "array<struct<url: string, count: bigint>>",
    "error": "array<struct<url: string>>",
}
_SEARCH_PAGE_SCHEMA = {
    "resourceType": "string",
    "total": "bigint",
    "entry": "array<struct<fullUrl: string>>",
}


def census(resources: DataFrame) -> DataFrame:
    """Count resources, files, and missing, distinct and duplicate ids per resource type."""
    unpivoted = resources.where("NOT malformed").selectExpr(
        "coalesce(resource_type, '?') AS resource_type",
        "stack(2, true, resource_id, false, file_path) AS (is_id, value)",
    )
    counts = (
        unpivoted.groupBy("resource_type", "is_id", "value")
        .count()
        .groupBy("resource_type")
        .agg(
            *exprs(
                "sum(if(is_id, count, 0)) AS resources",
                "count_if(NOT is_id) AS files",
                "sum(if(value IS NULL, count, 0)) AS without_id",
                "count_if(is_id AND value IS NOT NULL) AS distinct_ids",
                "count_if(is_id AND value IS NOT NULL AND count > 1) AS repeated_ids",
            )
        )
    )
    ranked = number_rows(counts, "rank", ["-resources", "resource_type"])
    return ranked.selectExpr(*counts.columns, "int(rank) AS place")


def find_dangling_references(resources: DataFrame) -> DataFrame:
    """Return shared resources that are referenced but were not delivered, with their reference counts.

    Each resource emits both its own key and its reference targets, so one aggregation replaces a join.
    """
    is_shared = is_in("resource_type", SHARED_TYPES)
    own_key_array = (
        f"if({is_shared}, array(resource_type || '/' || resource_id), array())"
    )
    stack_expr = f"stack(3, 'mention', targets, 'resource', array_distinct(targets), 'delivered', {own_key_array})"
    return (
        resources.where("NOT malformed")
        .selectExpr(
            "resource_type",
            "resource_id",
            f"{extract_nested_targets('json', SHARED_TYPES)} AS targets",
        )
        .selectExpr(f"{stack_expr} AS (role, targets)")
        .selectExpr("role", "explode(targets) AS target")
        .groupBy("target")
        .agg(
            *exprs(
                "substring_index(target, '/', 1) AS target_type",
                "count_if(role = 'mention') AS mentions",
                "count_if(role = 'resource') AS resources",
                "any(role = 'delivered') AS is_delivered",
            )
        )
        .where("NOT is_delivered")
        .drop("is_delivered")
    )


def search_completeness(files: DataFrame) -> DataFrame:
    """Compare each saved search's entry count across all pages with the total declared on its first page."""
    pages = files.where(
        "kind = 'search_page' AND search_patient IS NOT NULL AND search_type IS NOT NULL"
    )
    return (
        parse_objects(pages, "body", _SEARCH_PAGE_SCHEMA)
        .selectExpr("*", "doc.resourceType <=> 'Bundle' AS is_page")
        .groupBy("search_patient", "search_type")
        .agg(
            *exprs(
                "count(*) AS pages",
                "count_if(NOT is_page) AS bad_pages",
                "sum(if(is_page AND doc.entry IS NOT NULL, size(doc.entry), 0)) AS received",
                "min_by(if(is_page, doc.total, NULL), file_path) FILTER (WHERE page_no = 1) AS expected",
            )
        )
        .selectExpr("*", "received = expected AS complete")
    )


def manifest_findings(deliveries: Deliveries) -> DataFrame:
    """Reconcile each export's files against its manifest.

    Returns (manifest_path, file_name, expected, received, verdict). A listed file is 'ok', 'mismatch',
    'no_count' or 'missing', and a file that was received but not listed is 'unlisted'. Error files reported
    by the server are 'error_file'. The manifest itself may be 'empty' or 'unreadable'.
    """
    manifests = deliveries.files.where("kind = 'manifest'").selectExpr(
        "file_path AS manifest_path", f"{folder_name('file_path')} AS folder", "body"
    )
    parsed_manifests = parse_objects(manifests, "body", _MANIFEST_SCHEMA)
    received_files = (
        deliveries.lines.where("NOT endswith(file_path, '.json')")
        .groupBy("file_path")
        .agg(*exprs(f"count_if({is_not_blank('line_text')}) AS received"))
        .selectExpr(
            f"{folder_name('file_path')} AS folder",
            f"{base_name('file_path')} AS file_name",
            "received",
        )
    )
    listed_files = parsed_manifests.selectExpr(
        "manifest_path", "inline(doc.output)"
    ).selectExpr(
        "manifest_path",
        f"{base_name('url')} AS file_name",
        "count AS expected",
        "true AS is_listed",
    )
    verdict_expr = """CASE
        WHEN is_listed IS NULL THEN 'unlisted'
        WHEN received IS NULL THEN 'missing'
        WHEN expected IS NULL THEN 'no_count'
        WHEN expected <> received THEN 'mismatch'
        ELSE 'ok' END"""
    readable_manifests = parsed_manifests.where("doc IS NOT NULL").select(
        "manifest_path", "folder"
    )
    received_with_manifest = lookup(
        received_files, readable_manifests, ["folder"], "inner"
    )
    reconciled_files = listed_files.join(
        received_with_manifest, ["manifest_path", "file_name"], "full"
    ).selectExpr(
        "manifest_path",
        "file_name",
        "expected",
        "received",
        f"{verdict_expr} AS verdict",
    )
    error_files = parsed_manifests.selectExpr(
        "manifest_path", "inline(doc.error)"
    ).selectExpr(
        "manifest_path", f"{base_name('url')} AS file_name", "'error_file' AS verdict"
    )
    empty_or_unreadable = parsed_manifests.where(
        "doc.output IS NULL OR size(doc.output) = 0"
    ).selectExpr("manifest_path", "if(doc IS NULL, 'unreadable', 'empty') AS verdict")
    return union_all([reconciled_files, error_files, empty_or_unreadable])


def summarise_export_completeness(findings: DataFrame) -> DataFrame:
    """Return expected and received line counts per manifest, marking it complete if no problems were found."""
    problem_count = "count_if(verdict NOT IN ('ok', 'no_count'))"
    return findings.groupBy("manifest_path").agg(
        *exprs(
            "coalesce(sum(expected), 0) AS lines_expected",
            "coalesce(sum(received), 0) AS lines_received",
            f"{problem_count} AS problems",
            f"{problem_count} = 0 AS complete",
        )
    )
