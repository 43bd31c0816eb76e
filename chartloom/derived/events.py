"""Union CDM event tables under a common schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chartloom.operators.frames import union_all
from chartloom.schemas.cdm import CORE_EVENT_TABLES, EventTable
from chartloom.sources.database import Tables


def select_events(cdm: Tables, table: EventTable, *extra_exprs: str) -> DataFrame:
    """Select (cdm_table, row_id, person_id, concept_id, start_date, end_date) and any `extra_exprs`."""
    return cdm[table.name].selectExpr(
        f"'{table.name}' AS cdm_table",
        f"{table.id} AS row_id",
        "person_id",
        f"{table.concept} AS concept_id",
        f"{table.start} AS start_date",
        f"{table.end or 'CAST(NULL AS date)'} AS end_date",
        *extra_exprs,
    )


def union_events(
    cdm: Tables, tables: Iterable[EventTable] = CORE_EVENT_TABLES
) -> DataFrame:
    """Union all `tables` using the common schema of `select_events`."""
    return union_all(select_events(cdm, table) for table in tables)
