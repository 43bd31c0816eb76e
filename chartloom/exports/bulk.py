"""Export resources as NDJSON, partitioned by resource type."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from chartloom.conversion.resources import read_resource_texts, select_resources
from chartloom.functions.dates import is_after
from chartloom.functions.literals import literal
from chartloom.functions.text import remove_line_breaks
from chartloom.operators.frames import exprs, literal_table
from chartloom.runtime.filesystem import create_overwrite_writer, with_part_file_prefix
from chartloom.schemas.fhir import MAPPED_TYPES, META
from chartloom.sources.deliveries import NDJSON_PART_PREFIX, Deliveries

_COUNT_CONDITIONS = {
    "exported": "is_changed",
    "unchanged": "NOT is_changed",
    "undated": "is_changed IS NULL",
}


def export_by_type(
    deliveries: Deliveries,
    output_dir: str,
    types: Sequence[str] = MAPPED_TYPES,
    since: datetime | None = None,
) -> DataFrame:
    """Overwrite `<output_dir>/ndjson` with the resources of `types`, in files that a conversion can read.

    Files are partitioned into `resource_type=<type>` folders and keep their Spark-generated names, because
    every rename on an object store is a copy.

    If `since` is given, only resources last updated after it are written. Returns per-type counts of
    resources that were exported, unchanged, or skipped because their timestamp was missing or invalid.
    """
    spark = deliveries.lines.sparkSession
    is_changed = "true" if since is None else is_after("doc.meta.lastUpdated", since)
    resources = select_resources(read_resource_texts(deliveries), types, {"meta": META})
    metric_exprs = (
        f"count_if(resource_type = {literal(name)} AND {condition}) AS {metric}_{i}"
        for i, name in enumerate(types)
        for metric, condition in _COUNT_CONDITIONS.items()
    )
    # Collect metrics during the write to avoid a second pass over the JSON.
    observation = Observation()
    flagged = resources.selectExpr(
        "resource_type", "json", f"{is_changed} AS is_changed"
    )
    changed = flagged.observe(observation, *exprs(*metric_exprs)).where("is_changed")
    lines = changed.selectExpr("resource_type", remove_line_breaks("json"))
    with_part_file_prefix(
        create_overwrite_writer(lines, ["resource_type"]), NDJSON_PART_PREFIX
    ).text(f"{output_dir}/ndjson")
    metrics = observation.get
    rows = [
        (name, *(metrics[f"{metric}_{i}"] for metric in _COUNT_CONDITIONS))
        for i, name in enumerate(types)
    ]
    return literal_table(
        spark,
        rows,
        {"resource_type": "string", **dict.fromkeys(_COUNT_CONDITIONS, "bigint")},
    )
