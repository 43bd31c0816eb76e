"""Cohort inclusion rules and attrition statistics.

Entry events are aggregated by person and day: (person_id, start_date, events, ...), where `events` is the
number of entry events in the row. Events with the same person and date share the same rule results, and a
person's row count is bounded by the number of calendar days, so per-person window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from chartloom.cohorts.stages import find_matching_events, filter_by_min_age
from chartloom.operators.frames import (
    exprs,
    literal_table,
    repeat_rows,
    union_all,
    with_exprs,
)
from chartloom.operators.intervals import count_events_in_window
from chartloom.operators.joins import prefilter_by_keys
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import EventTable
from chartloom.sources.database import Tables

# A rule takes the aggregated entry events and the CDM, and returns the (person_id, start_date) keys that satisfy it.
Rule = Callable[[DataFrame, Tables], DataFrame]

MAX_RULES = 63
ALL_EVENTS, BEST_EVENTS = 0, 1

_ENTRY_KEY = ["person_id", "start_date"]


def minimum_age(years: int) -> Rule:
    """Return a rule that is satisfied from the calendar year in which the person turns `years`."""
    return lambda entries, cdm: filter_by_min_age(entries, cdm["person"], years)


def _make_event_count_rule(
    count_predicate: str,
    table: EventTable,
    roots: Sequence[int] | None,
    first_day: int | None,
    last_day: int,
) -> Rule:
    def rule(entries: DataFrame, cdm: Tables) -> DataFrame:
        events = prefilter_by_keys(
            find_matching_events(cdm, table, roots), entries, ["person_id"]
        )
        date_dfs = (
            df.selectExpr("person_id", "start_date AS day") for df in (entries, events)
        )
        event_counts = count_events_in_window(
            *date_dfs, ["person_id"], first_day, last_day
        )
        return event_counts.where(f"nearby {count_predicate}").withColumnRenamed(
            "day", "start_date"
        )

    return rule


def has_event(
    table: EventTable,
    roots: Sequence[int] | None = None,
    first_day: int | None = None,
    last_day: int = 0,
) -> Rule:
    """Return a rule requiring a matching event in a window of days relative to entry (default: on or before it)."""
    return _make_event_count_rule("> 0", table, roots, first_day, last_day)


def has_no_event(
    table: EventTable,
    roots: Sequence[int] | None = None,
    first_day: int | None = None,
    last_day: int = 0,
) -> Rule:
    """Return a rule requiring no matching event in the window; the negation of `has_event`."""
    return _make_event_count_rule("= 0", table, roots, first_day, last_day)


def all_rules_mask(rule_count: int) -> int:
    """Return the bitmask of an event that satisfies every rule."""
    return (1 << rule_count) - 1


def with_rule_masks(
    entries: DataFrame, cdm: Tables, rules: Sequence[Rule]
) -> DataFrame:
    """Add a `rule_mask` column in which bit n is set if rule n is satisfied."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"a mask holds at most {MAX_RULES} rules, not {len(rules)}")
    if not rules:
        return with_exprs(entries, rule_mask="0L")
    entries = materialize(entries, "entries")
    rule_matches = union_all(
        rule(entries, cdm).selectExpr(*_ENTRY_KEY, f"{1 << i}L AS bit")
        for i, rule in enumerate(rules)
    )
    masks = rule_matches.groupBy(*_ENTRY_KEY).agg(*exprs("bit_or(bit) AS rule_mask"))
    return entries.join(masks, _ENTRY_KEY, "left").fillna(0, ["rule_mask"])


def rank_entry_events(entries: DataFrame) -> DataFrame:
    """Add `first_event_id`, which numbers each person's events from 1, and `is_best`, true for one row per person.

    The best row satisfies the most rules. Ties are broken by the lowest satisfied rule index, then by earliest date.
    """
    cumulative_window = (
        "OVER (PARTITION BY person_id ORDER BY start_date ROWS UNBOUNDED PRECEDING)"
    )
    rank_order = "bit_count(rule_mask) DESC, rule_mask & -rule_mask, start_date"
    rank_window = f"OVER (PARTITION BY person_id ORDER BY {rank_order})"
    return entries.selectExpr(
        "*",
        f"sum(events) {cumulative_window} - events + 1 AS first_event_id",
        f"row_number() {rank_window} = 1 AS is_best",
    )


def explode_entry_events(ranked_entries: DataFrame) -> DataFrame:
    """Expand the output of `rank_entry_events` to one row per entry event."""
    return repeat_rows(ranked_entries, "events", spread_by=_ENTRY_KEY).selectExpr(
        "person_id",
        "first_event_id + copy - 1 AS event_id",
        "start_date",
        "op_end_date",
        "rule_mask",
        "is_best AND copy = 1 AS is_best",
    )


def count_masks(ranked_entries: DataFrame) -> DataFrame:
    """Count events per mask as (mode_id, rule_mask, person_count), for all events and for each person's best."""
    stack_expr = f"stack(2, {ALL_EVENTS}, events, {BEST_EVENTS}, bigint(is_best)) AS (mode_id, n)"
    return (
        ranked_entries.selectExpr("rule_mask", stack_expr)
        .where("n > 0")
        .groupBy("mode_id", "rule_mask")
        .agg(*exprs("sum(n) AS person_count"))
    )


def _with_default_mode_rows(mask_counts: DataFrame) -> DataFrame:
    default_rows = [(mode, 0, 0) for mode in (ALL_EVENTS, BEST_EVENTS)]
    schema = {"mode_id": "int", "rule_mask": "bigint", "person_count": "bigint"}
    return mask_counts.select(*schema).union(
        literal_table(mask_counts.sparkSession, default_rows, schema)
    )


def _count_events_where(condition: str) -> str:
    return f"sum(if({condition}, person_count, 0))"


def _totals(rule_count: int) -> tuple[str, str]:
    final_count = _count_events_where(f"rule_mask = {all_rules_mask(rule_count)}")
    return "sum(person_count) AS base_count", f"{final_count} AS final_count"


def summarise_attrition(mask_counts: DataFrame, rule_count: int) -> DataFrame:
    """Return the event counts before and after applying all inclusion rules, per mode."""
    return (
        _with_default_mode_rows(mask_counts)
        .groupBy("mode_id")
        .agg(*exprs(*_totals(rule_count)))
    )


def compute_rule_statistics(mask_counts: DataFrame, rule_count: int) -> DataFrame:
    """Per mode and rule, count the events that satisfy the rule and those excluded by it alone (`gain_count`)."""
    rule_bit = "shiftleft(1L, rule_sequence)"
    satisfied_count = _count_events_where(f"rule_mask & {rule_bit} <> 0")
    gain_count = _count_events_where(
        f"rule_mask = {all_rules_mask(rule_count)} - {rule_bit}"
    )
    return (
        _with_default_mode_rows(mask_counts)
        .selectExpr(
            "*", f"posexplode(array_repeat(0, {rule_count})) AS (rule_sequence, unused)"
        )
        .groupBy("mode_id", "rule_sequence")
        .agg(
            *exprs(
                f"{satisfied_count} AS person_count",
                f"{gain_count} AS gain_count",
                *_totals(rule_count),
            )
        )
    )
