"""Observation periods: the time in which a person's events would be recorded, used as the denominator of rates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chartloom.derived.events import union_events
from chartloom.operators.frames import exprs
from chartloom.operators.numbering import number_rows
from chartloom.schemas.cdm import CORE_EVENT_TABLES, OBSERVATION, EventTable
from chartloom.schemas.concepts import INFERRED_PERIOD
from chartloom.sources.database import Tables

# Tables whose dates bound a period. Devices, for example, are excluded as they are dated by manufacture, not care.
PERIOD_SOURCES = (*CORE_EVENT_TABLES, OBSERVATION)

SPAN_SCHEMA = {"person_id": "bigint", "period_start": "date", "period_end": "date"}

PERIOD_COLUMNS = (
    "person_id",
    "period_start AS observation_period_start_date",
    "period_end AS observation_period_end_date",
    f"{INFERRED_PERIOD}L AS period_type_concept_id",
)


def compute_event_spans(events: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Return (person_id, period_start, period_end) from each person's earliest and latest dates, batch or streaming."""
    span_aggregates = (
        "min(least(start_date, end_date)) AS period_start",
        "max(greatest(start_date, end_date)) AS period_end",
    )
    return events.groupBy("person_id").agg(*exprs(*span_aggregates, *extra_aggregates))


def build_observation_period_table(spans: DataFrame) -> DataFrame:
    """The `observation_period` table from `event_spans`, numbered by person."""
    numbered = number_rows(spans, "observation_period_id", ["person_id"])
    return numbered.selectExpr("observation_period_id", *PERIOD_COLUMNS)


def infer_periods(
    cdm: Tables, sources: Iterable[EventTable] = PERIOD_SOURCES
) -> DataFrame:
    """Infer one observation period per person with an event in `sources`, skipping missing tables."""
    return build_observation_period_table(
        compute_event_spans(
            union_events(cdm, [table for table in sources if table.name in cdm])
        )
    )


def read_observation_periods(cdm: Tables) -> DataFrame:
    """Read the stored observation periods as (person_id, start_date, end_date) intervals."""
    return cdm["observation_period"].selectExpr(
        "person_id",
        "observation_period_start_date AS start_date",
        "observation_period_end_date AS end_date",
    )
