"""Build filters from the keys of a small lookup table. Unlike a join, a filter can be pushed down to skip data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from chartloom.functions.literals import literal

# Beyond this many OR-ed predicates, planning and code generation are likely to cost more than the filter saves.
MAX_EQUALITY_PREDICATES = 128


def collect_distinct_if_small(df: DataFrame, max_rows: int) -> list[tuple] | None:
    """Collect the sorted distinct rows that contain no nulls, or return None if there are more than `max_rows`."""
    distinct_rows = df.dropna().distinct().limit(max_rows + 1).collect()
    return None if len(distinct_rows) > max_rows else sorted(map(tuple, distinct_rows))


def equals_any_sql(columns: Sequence[str], keys: Iterable[Sequence]) -> str:
    """Build a predicate matching any of `keys`. Uses OR, as Parquet pushdown reduces a long IN list to min/max."""
    predicates = (
        " AND ".join(f"{c} = {literal(v)}" for c, v in zip(columns, key, strict=True))
        for key in keys
    )
    return " OR ".join(predicates) or "false"
