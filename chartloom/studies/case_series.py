"""Self-controlled case series (SCCS): compare event rates in exposed and unexposed time within each person.

Each person is their own control, so time-invariant confounders cancel out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.operators.frames import exprs, union_all
from chartloom.operators.intervals import interval_boundaries

# Exposure odds are binned on a natural log scale, and each bin is summarised by its moments. The
# relative deviation from a bin's centre is at most about 1/32, so the truncation error, of order
# (1/32)^10, is at the limit of double precision.
_BINS_PER_LOG_UNIT = 16
_NUM_MOMENTS = 10

# The log rate ratio is found by bisection over [-limit, limit] with a fixed number of steps.
_LOG_RATIO_LIMIT = 64
_BISECTION_STEPS = 56


def summarise_case_exposure(
    periods: DataFrame, event_days: DataFrame, eras: DataFrame
) -> DataFrame:
    """Count exposed and unexposed observed days, and total and exposed event days, per person and `concept_id`.

    `periods` and `eras` are intervals and `event_days` is (person_id, day). Eras must not overlap within a
    person and concept. Only cases are returned: persons with exposed, unexposed and event days.

    To avoid range joins between eras and periods or events, a window over each person's timeline computes
    cumulative observed days and event days. An era's counts are the differences between its two boundaries.
    """
    era_boundaries = interval_boundaries(eras, ["person_id", "concept_id"])
    timeline = (
        union_all(
            [
                interval_boundaries(periods, ["person_id"]).selectExpr(
                    "person_id", "day", "opened - closed AS change"
                ),
                event_days.selectExpr("person_id", "day", "1 AS events"),
                era_boundaries.select("person_id", "day"),
            ]
        )
        .groupBy("person_id", "day")
        .agg(
            *exprs(
                "coalesce(sum(change), 0) AS change",
                "coalesce(max(events), 0) AS events",
            )
        )
    )
    day_window = "OVER (PARTITION BY person_id ORDER BY day)"
    person_window = "OVER (PARTITION BY person_id)"
    running_totals = (
        timeline.selectExpr(
            "*",
            f"sum(change) {day_window} > 0 AS is_observed",
            f"lead(day) {day_window} AS next_day",
        )
        .selectExpr(
            "person_id",
            "day",
            "if(is_observed, datediff(next_day, day), 0) AS days",
            "if(is_observed, events, 0) AS events",
        )
        .selectExpr(
            "person_id",
            "day",
            f"sum(days) {day_window} - days AS days_before",
            f"sum(events) {day_window} - events AS events_before",
            f"sum(days) {person_window} AS observed_days",
            f"sum(events) {person_window} AS event_days",
        )
        .where("event_days > 0")
    )
    return (
        era_boundaries.join(running_totals, ["person_id", "day"])
        .groupBy("person_id", "concept_id", "observed_days", "event_days")
        .agg(
            *exprs(
                "sum((closed - opened) * days_before) AS exposed_days",
                "sum((closed - opened) * events_before) AS exposed_event_days",
            )
        )
        .selectExpr("*", "observed_days - exposed_days AS unexposed_days")
        .where("exposed_days > 0 AND unexposed_days > 0")
    )


def _expected_exposed_events_expr(log_ratio: str) -> str:
    """Return SQL for the expected exposed event days at a given log rate ratio, summed over the bins in `bands`.

    For a case with exposure odds c(1 + d) and rate ratio r, an event day is exposed with probability
    1 - (1 - q) / (1 + qd), where q = rc / (1 + rc). Expanded as a geometric series in qd, the sum over a bin
    depends only on that bin's moments of d.
    """
    series = "0D"
    for power in range(_NUM_MOMENTS - 1, 0, -1):
        series = f"(band.m{power} - q * {series})"
    probability = f"1 / (1 + exp(-({log_ratio}) - band.log_odds))"
    return f"""aggregate(bands, 0D, (expected, band) ->
        expected + transform(array({probability}), q -> q * (band.m0 + (1 - q) * {series}))[0])"""


def estimate_rate_ratios(cases: DataFrame) -> DataFrame:
    """Return case totals and the conditional Poisson estimate of `rate_ratio` for each concept.

    The estimate is the ratio at which expected and observed exposed event days are equal. It is null if none
    or all of the event days were exposed. One aggregation reduces any number of cases to at most a few
    hundred bins per concept, and the equation is solved on those bins.
    """
    count_columns = (
        "exposed_days",
        "unexposed_days",
        "event_days",
        "exposed_event_days",
    )
    sum_exprs = [f"sum({column}) AS {column}" for column in count_columns]
    moments = ", ".join(
        f"sum(event_days * power(deviation, {power})) AS m{power}"
        for power in range(_NUM_MOMENTS)
    )
    midpoint = "(bracket.low + bracket.high) / 2"
    bisection_expr = f"""aggregate(
        sequence(1, {_BISECTION_STEPS}),
        struct(-{_LOG_RATIO_LIMIT}D AS low, {_LOG_RATIO_LIMIT}D AS high),
        (bracket, step) -> if({_expected_exposed_events_expr(midpoint)} < exposed_event_days,
            struct({midpoint} AS low, bracket.high AS high), struct(bracket.low AS low, {midpoint} AS high)),
        bracket -> exp({midpoint}))"""
    return (
        cases.selectExpr("*", "exposed_days / unexposed_days AS odds")
        .selectExpr(
            "*",
            f"rint(ln(odds) * {_BINS_PER_LOG_UNIT}) / {_BINS_PER_LOG_UNIT} AS log_odds",
        )
        .selectExpr("*", "odds / exp(log_odds) - 1 AS deviation")
        .groupBy("concept_id", "log_odds")
        .agg(
            *exprs(
                "count(*) AS cases", *sum_exprs, f"struct(log_odds, {moments}) AS band"
            )
        )
        .groupBy("concept_id")
        .agg(
            *exprs(
                "sum(cases) AS cases",
                *sum_exprs,
                "sort_array(collect_list(band)) AS bands",
            )
        )
        .selectExpr(
            "concept_id",
            "cases",
            *count_columns,
            f"CASE WHEN exposed_event_days BETWEEN 1 AND event_days - 1 THEN {bisection_expr} END AS rate_ratio",
        )
    )
