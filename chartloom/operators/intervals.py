"""Operators on closed date intervals stored in the columns `start_date` and `end_date`.

Every operator first aggregates its input to one row per key and calendar day. Subsequent windows and joins
are therefore bounded by the number of days, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.functions.dates import day_bin
from chartloom.operators.frames import exprs, repeat_rows, union_all

# Bin size for range joins: dates are only compared with intervals in the same bin.
_BIN_DAYS = 1024
# Dates before about 1950 share one bin, as do those after about 2050, so that an interval with a
# sentinel start or end date is not exploded into thousands of rows.
_FIRST_BIN, _LAST_BIN = -8, 29


def collapse_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_days: int | str
) -> DataFrame:
    """Merge each key's intervals into runs, returning (keys, start_date, end_date, events, event_days).

    Ordered by start and then end, an interval begins a new run if it starts more than `gap_days` (a number
    or a key column name) after every earlier end. `events` counts the intervals in a run and `event_days`
    sums their inclusive lengths. If the input already has these columns, they are treated as pre-aggregated
    totals, so results can be merged again.
    """
    default_weights = {
        "events": "1L",
        "event_days": "events * (datediff(end_date, start_date) + 1)",
    }
    for name, default in default_weights.items():
        if name not in intervals.columns:
            intervals = intervals.selectExpr("*", f"{default} AS {name}")
    aggregates = exprs(
        "max(end_date) AS end_date",
        "sum(events) AS events",
        "sum(event_days) AS event_days",
    )

    # Intervals with the same start date share a run, unless they are reversed by more than `gap_days` and
    # so cannot be extended. Each such interval that joins no existing run becomes its own run.
    is_reversed_beyond_gap = f"datediff(start_date, end_date) > {gap_days}"
    grouped_by_start = intervals.groupBy(
        *keys,
        "start_date",
        *exprs(f"if({is_reversed_beyond_gap}, end_date, NULL) AS stray_end"),
    )

    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start_date, end_date"
    max_prior_end = f"max(end_date) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    runs_df = (
        grouped_by_start.agg(*aggregates)
        .selectExpr(
            "*",
            f"if(datediff(start_date, {max_prior_end}) <= {gap_days}, 0, 1) AS opens",
        )
        .selectExpr(
            "*", f"sum(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run"
        )
        .groupBy(*keys, "run")
        .agg(*exprs("min(start_date) AS start_date"), *aggregates)
        .selectExpr("*", f"if({is_reversed_beyond_gap}, events, 1L) AS copies")
    )
    return repeat_rows(runs_df, "copies").selectExpr(
        *keys,
        "start_date",
        "end_date",
        "events div copies AS events",
        "event_days div copies AS event_days",
    )


def _bin_sql(date_col: str) -> str:
    return f"greatest({_FIRST_BIN}, least({_LAST_BIN}, {day_bin(date_col, _BIN_DAYS)}))"


def _explode_bins(intervals: DataFrame) -> DataFrame:
    bins = f"sequence({_bin_sql('start_date')}, {_bin_sql('end_date')})"
    return intervals.selectExpr("*", f"explode({bins}) AS bin")


def join_earliest_covering_interval(
    points_df: DataFrame, date_col: str, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep points whose `date_col` is in an interval with the same key, adding the earliest such end as `cover_end`.

    Rows in `points_df` must be distinct. Among intervals with the same end date, only the longest matters.
    """
    binned_intervals_df = _explode_bins(
        intervals.where("start_date <= end_date")
        .groupBy(*keys, "end_date")
        .agg(*exprs("min(start_date) AS start_date"))
    ).selectExpr(*keys, "bin", "start_date AS cover_start", "end_date AS cover_end")
    return (
        points_df.selectExpr("*", f"{_bin_sql(date_col)} AS bin")
        .join(binned_intervals_df, [*keys, "bin"])
        .where(f"{date_col} BETWEEN cover_start AND cover_end")
        .groupBy(*points_df.columns, "bin")
        .agg(*exprs("min(cover_end) AS cover_end"))
        .drop("bin")
    )


def interval_boundaries(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (keys, day, opened, closed), opening each interval on its start date and closing it the day after its end.

    The running sum of `opened - closed` is the number of intervals active on a given day. Reversed
    intervals contain no days and produce no rows.
    """
    boundaries_sql = "stack(2, start_date, 1L, 0L, date_add(end_date, 1), 0L, 1L) AS (day, opened, closed)"
    return intervals.where("start_date <= end_date").selectExpr(*keys, boundaries_sql)


def count_overlapping_pairs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count same-key interval pairs where each starts on or before the other's end, as a single `pairs` row.

    Pairs are counted with a sweep line rather than enumerated: intervals that open on a given day overlap
    each other and every interval that is still open.
    """
    active_count = (
        f"sum(opened - closed) OVER (PARTITION BY {', '.join(keys)} ORDER BY day)"
    )
    forward_pairs_df = (
        interval_boundaries(intervals, keys)
        .groupBy(*keys, "day")
        .agg(*exprs("sum(opened) AS opened", "sum(closed) AS closed"))
        .selectExpr(
            f"opened * ({active_count} - opened) + opened * (opened - 1) div 2 AS pairs"
        )
    )

    # A reversed interval only matches a forward interval that contains both of its dates.
    interval_counts_df = intervals.groupBy(*keys, "start_date", "end_date").count()
    reversed_counts_df = interval_counts_df.where("end_date < start_date").selectExpr(
        *keys,
        f"{_bin_sql('end_date')} AS bin",
        "end_date AS low",
        "start_date AS high",
        "count AS n",
    )
    reversed_pairs_df = (
        reversed_counts_df.join(
            _explode_bins(interval_counts_df.where("start_date <= end_date")),
            [*keys, "bin"],
        )
        .where("start_date <= low AND high <= end_date")
        .selectExpr("n * count AS pairs")
    )
    return union_all([forward_pairs_df, reversed_pairs_df]).selectExpr(
        "coalesce(sum(pairs), 0) AS pairs"
    )


def count_events_in_window(
    points_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    start_offset: int | None,
    end_offset: int,
) -> DataFrame:
    """For each distinct (keys, day) in `points_df`, count the events within a date window as `nearby`.

    Both DataFrames need the key columns and `day`. The window spans `start_offset` to `end_offset` days from
    the point, inclusive. Negative offsets look back, and `start_offset=None` makes the lookback unbounded.
    """
    daily_counts_df = (
        points_df.selectExpr(*keys, "day", "true AS is_point", "0L AS marks")
        .union(events_df.selectExpr(*keys, "day", "false", "1L"))
        .groupBy(*keys, "day")
        .agg(*exprs("max(is_point) AS is_point", "sum(marks) AS marks"))
    )

    def running_count_sql(offset: int) -> str:
        bound = f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        frame = f"ORDER BY unix_date(day) RANGE BETWEEN UNBOUNDED PRECEDING AND {bound}"
        return f"coalesce(sum(marks) OVER (PARTITION BY {', '.join(keys)} {frame}), 0)"

    # Subtracting running sums costs the same for any window width, whereas a sliding frame is recomputed per row.
    window_count = running_count_sql(end_offset) + (
        "" if start_offset is None else f" - {running_count_sql(start_offset - 1)}"
    )
    return (
        daily_counts_df.selectExpr("*", f"{window_count} AS nearby")
        .where("is_point")
        .select(*keys, "day", "nearby")
    )
