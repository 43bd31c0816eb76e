"""Assign consecutive, deterministic IDs without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chartloom.functions.literals import case_when
from chartloom.operators.frames import exprs
from chartloom.runtime.scratch import materialize


def number_rows(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    within: str | None = None,
    after: Mapping[str, int] | None = None,
    split: bool = False,
) -> DataFrame:
    """Add `id_col`, numbering the rows 1..N in `order_by` order.

    `within` names a low-cardinality string column, such as a table name. Each value gets its own sequence,
    which continues from `after[value]` if provided. With `split`, the output is also partitioned on disk by
    `within`, so filters on it benefit from partition pruning. That column then comes last, and its values
    must not be empty.

    Rows are range-partitioned, sorted and materialized, which fixes each row's position. Only per-partition
    counts and start positions are collected, to convert positions within partitions into global row numbers.
    """
    sort_keys = exprs(*([within] if within else []), *order_by)
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS place",
        ),
        "numbered",
        partition_by=[within] if within and split else (),
    )
    sequence_key = within or "''"
    partition_stats = (
        sorted_df.groupBy(*exprs("range_no", f"{sequence_key} AS sequence"))
        .agg(*exprs("min(place) AS first_place", "count(*) AS n"))
        .collect()
    )

    partition_offsets: dict[int, int] = {}
    sequence_offsets: dict[str, str] = {}
    rows_before = 0
    for stats in sorted(partition_stats, key=lambda row: row.first_place):
        partition_offsets.setdefault(stats.range_no, rows_before - stats.first_place)
        sequence_offsets.setdefault(
            stats.sequence, f"{(after or {}).get(stats.sequence, 0) + 1 - rows_before}L"
        )
        rows_before += stats.n

    offsets_sql = ", ".join(
        f"{partition_offsets.get(i, 0)}L"
        for i in range(max(partition_offsets, default=0) + 1)
    )
    row_number_sql = f"place + array({offsets_sql})[range_no] + {case_when(sequence_key, sequence_offsets, '0L')}"
    return sorted_df.selectExpr(f"{row_number_sql} AS {id_col}", "*").drop(
        "range_no", "place"
    )
