"""DataFrame transformations that turn clinical events into cohort spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartloom.derived.events import select_events
from chartloom.derived.periods import read_observation_periods
from chartloom.operators.frames import exprs, with_exprs
from chartloom.operators.intervals import join_earliest_covering_interval
from chartloom.schemas.cdm import DRUG, EventTable
from chartloom.sources.database import Tables
from chartloom.vocabulary.hierarchy import filter_by_concept_set


def find_matching_events(
    cdm: Tables, table: EventTable, roots: Sequence[int] | None = None
) -> DataFrame:
    """Return the events in a concept set, or all events in the table if `roots` is None.

    A null end date defaults to the start date plus `days_supply` if available, otherwise plus one day.
    """
    days_supply = "days_supply" if table == DRUG else "CAST(NULL AS int)"
    events = select_events(cdm, table, f"{days_supply} AS supply")
    if roots is not None:
        events = filter_by_concept_set(events, cdm, roots)
    end_date = "coalesce(end_date, date_add(start_date, coalesce(supply, 1)))"
    return events.selectExpr(
        "row_id", "person_id", "start_date", f"{end_date} AS end_date"
    )


def get_first_occurrences(events: DataFrame) -> DataFrame:
    """Return each person's earliest event, breaking ties by the lowest row ID."""
    return events.groupBy("person_id").agg(
        *exprs(
            "min(start_date) AS start_date",
            "min_by(end_date, struct(start_date, row_id)) AS end_date",
        )
    )


def filter_by_min_age(events: DataFrame, person: DataFrame, years: int) -> DataFrame:
    """Keep events at least `years` calendar years after the birth year. Events with an unknown age are dropped."""
    birth_years = person.selectExpr("person_id AS born_id", "year_of_birth").distinct()
    join_condition = expr(
        f"person_id = born_id AND year(start_date) - {int(years)} >= year_of_birth"
    )
    return events.join(birth_years, join_condition, "left_semi")


def filter_by_observation_period(
    events: DataFrame, cdm: Tables, prior_days: int, post_days: int = 0
) -> DataFrame:
    """Return distinct events with the required prior and post observation in one period, adding `op_end_date`.

    Observation periods are not merged. If several qualify, the one with the earliest end date is used.
    """
    eligible_periods = with_exprs(
        read_observation_periods(cdm),
        start_date=f"date_add(start_date, {int(prior_days)})",
        end_date=f"date_sub(end_date, {int(post_days)})",
    )
    covered_events = join_earliest_covering_interval(
        events, "start_date", eligible_periods, ["person_id"]
    )
    return covered_events.selectExpr(
        *events.columns, f"date_add(cover_end, {int(post_days)}) AS op_end_date"
    )


def with_exit_date(entries: DataFrame) -> DataFrame:
    """Set `end_date` to the observation period end, or to the event's end date if that is valid and earlier."""
    event_end_date = (
        "if(end_date >= start_date, end_date, NULL)"
        if "end_date" in entries.columns
        else "NULL"
    )
    return with_exprs(entries, end_date=f"least({event_end_date}, op_end_date)")


def get_first_entries(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each person's earliest span, including `extra_columns`."""
    first_span = (
        f"min(struct({', '.join(('start_date', 'end_date', *extra_columns))})) AS first"
    )
    return (
        spans.groupBy("person_id")
        .agg(*exprs(first_span))
        .select("person_id", "first.*")
    )
