"""Concept-level checks that return one (field, concept_id, violating, total) row per concept in use."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chartloom.operators.frames import exprs, union_all
from chartloom.operators.joins import lookup
from chartloom.schemas.cdm import EventTable
from chartloom.sources.database import Tables


def _count_concept_usage(cdm: Tables, tables: Iterable[EventTable]) -> DataFrame:
    """Count mapped rows by field, concept and source concept."""
    events_df = union_all(
        cdm[table.name].selectExpr(
            f"'{table.name}.{table.concept}' AS field",
            f"{table.concept} AS concept_id",
            f"{table.source_concept} AS source",
        )
        for table in tables
    )
    return events_df.where("concept_id <> 0").groupBy(*events_df.columns).count()


def _aggregate_by_concept(counts_df: DataFrame, violating_expr: str) -> DataFrame:
    aggregates = exprs(f"{violating_expr} AS violating", "sum(count) AS total")
    return counts_df.groupBy("field", "concept_id").agg(*aggregates)


def against_source_mapping(cdm: Tables, tables: Iterable[EventTable]) -> DataFrame:
    """Count rows whose concept is neither their source concept nor one of its 'Maps to' targets."""
    mappings_df = (
        cdm["concept_relationship"]
        .where("relationship_id = 'Maps to'")
        .selectExpr(
            "concept_id_1 AS source", "concept_id_2 AS concept_id", "true AS is_mapped"
        )
        .distinct()
    )
    usage_df = (
        _count_concept_usage(cdm, tables)
        .where("source <> 0")
        .join(mappings_df, ["source", "concept_id"], "left")
    )
    return _aggregate_by_concept(
        usage_df, "sum(if(is_mapped OR source = concept_id, 0, count))"
    )


def outside_hierarchy(cdm: Tables, tables: Iterable[EventTable]) -> DataFrame:
    """Count rows whose concept has no ancestor, so concept sets cannot include it by descendant expansion."""
    descendants_df = cdm["concept_ancestor"].selectExpr(
        "descendant_concept_id AS concept_id", "true AS is_placed"
    )
    usage_df = lookup(
        _count_concept_usage(cdm, tables), descendants_df.distinct(), ["concept_id"]
    )
    return _aggregate_by_concept(usage_df, "sum(if(is_placed, 0, count))")


def in_unusual_units(measurement: DataFrame) -> DataFrame:
    """Count measurements whose unit differs from the most common unit for their concept."""
    units_df = measurement.selectExpr(
        "'measurement.unit_concept_id' AS field",
        "measurement_concept_id AS concept_id",
        "unit_concept_id",
    )
    unit_counts_df = (
        units_df.where("concept_id <> 0 AND unit_concept_id <> 0")
        .groupBy(*units_df.columns)
        .count()
    )
    return _aggregate_by_concept(unit_counts_df, "sum(count) - max(count)")
