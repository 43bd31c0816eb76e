"""Drill down from violation counts to the offending rows, and trace rows to their source resources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chartloom.conversion.resources import LOAD_ORDER, read_resource_texts
from chartloom.derived.events import union_events
from chartloom.operators.joins import among, lookup
from chartloom.operators.skipping import (
    MAX_EQUALITY_PREDICATES,
    equals_any_sql,
    collect_distinct_if_small,
)
from chartloom.quality.common import BIRTH_DATE_SQL
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import CORE_EVENT_TABLES, EVENT_TABLES, EventTable
from chartloom.sources.database import Tables
from chartloom.sources.deliveries import Deliveries

SOURCE_COLUMNS = ("source_file", "source_resource", "source_id")

_ROW_KEY = ["cdm_table", "cdm_pk"]


def find_events_before_birth(
    cdm: Tables, tables: Iterable[EventTable] = CORE_EVENT_TABLES
) -> DataFrame:
    """Return events that start before the person's birth. `birth_assumed` means only the year was used."""
    birth_dates = cdm["person"].selectExpr(
        "person_id",
        f"{BIRTH_DATE_SQL} AS birth_date",
        "birth_datetime IS NULL AS birth_assumed",
    )
    return (
        lookup(
            union_events(cdm, tables), birth_dates.distinct(), ["person_id"], "inner"
        )
        .where("start_date < birth_date")
        .selectExpr(
            "cdm_table",
            "row_id",
            "person_id",
            "start_date AS event_date",
            "birth_date",
            "birth_assumed",
        )
    )


def find_implausible_dates(cdm: Tables) -> DataFrame:
    """Return one row per event and `problem`: it ends before it starts, or starts before the birth year."""
    persons = (
        cdm["person"]
        .select("person_id", "person_source_value", "year_of_birth")
        .distinct()
    )
    problems_sql = """stack(2, 'end_before_start', end_date < start_date,
        'before_birth_year', year(start_date) < year_of_birth) AS (problem, applies)"""
    return (
        lookup(union_events(cdm, EVENT_TABLES), persons, ["person_id"])
        .selectExpr(
            "cdm_table",
            "row_id AS cdm_pk",
            problems_sql,
            "person_source_value",
            "start_date",
        )
        .where("applies")
        .drop("applies")
    )


def _join_lineage_table(df: DataFrame, lineage: DataFrame) -> DataFrame:
    """Join to a table sorted by (cdm_table, cdm_pk). Small key sets are pushed down to skip Parquet pages."""
    df = materialize(df, "traced")
    keys = collect_distinct_if_small(df.select(_ROW_KEY), MAX_EQUALITY_PREDICATES)
    return df.join(
        (
            among(lineage, df, _ROW_KEY)
            if keys is None
            else lineage.where(equals_any_sql(_ROW_KEY, keys))
        ),
        _ROW_KEY,
    )


def trace(df: DataFrame, provenance: DataFrame) -> DataFrame:
    """Add `SOURCE_COLUMNS` by joining to provenance on (cdm_table, cdm_pk). Unmatched rows are dropped."""
    return _join_lineage_table(df, provenance.select(*_ROW_KEY, *SOURCE_COLUMNS))


def fetch_sources(df: DataFrame, cdm: Tables, deliveries: Deliveries) -> DataFrame:
    """Like `trace`, but add each resource's file position and raw `json` (null if the file is missing).

    Only the files that contain these resources are read.
    """
    positions = cdm["etl_row_ids"].withColumnsRenamed(
        {"destination": "cdm_table", "row_id": "cdm_pk"}
    )
    with_positions = materialize(_join_lineage_table(df, positions), "places")
    resource_texts = read_resource_texts(
        deliveries.only(with_positions.select("file_path").distinct())
    )
    matched_texts = among(resource_texts, with_positions, LOAD_ORDER)
    return with_positions.join(matched_texts, list(LOAD_ORDER), "left").select(
        *with_positions.columns, "json"
    )


def get_latest_events(cdm: Tables, k: int = 10) -> DataFrame:
    """Return (cdm_table, cdm_pk, start_date) of the `k` latest events by start, to surface mistyped years."""
    events = union_events(cdm, EVENT_TABLES).selectExpr(
        "cdm_table", "row_id AS cdm_pk", "start_date"
    )
    return events.orderBy(events["start_date"].desc(), *_ROW_KEY).limit(k)
