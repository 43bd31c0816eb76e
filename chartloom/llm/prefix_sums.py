"""Distributed prefix sums that avoid a global window, which would move all rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, spark_partition_id

from chartloom.llm.batches import batch_udf
from chartloom.operators.frames import literal_table
from chartloom.runtime.scratch import materialize


def _partition_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    row_count = total_size = 0
    for batch in batches:
        sizes = batch.to_numpy()
        prefix_sums = [
            row_count + np.arange(len(sizes)),
            total_size + np.cumsum(sizes) - sizes,
        ]
        yield pa.StructArray.from_arrays(prefix_sums, ["rows", "size"])
        row_count = row_count + len(sizes)
        total_size = total_size + int(sizes.sum())


def with_running_totals(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return `df` with exclusive prefix sums `rows_before` and `size_before` in sort order, and the total `size`.

    `size` must be a non-null bigint. Rows are range-partitioned and sorted, summed within each partition and
    materialized. Only the per-partition totals are collected, to compute each partition's starting offset.
    """
    spark = df.sparkSession
    sums_udf = batch_udf(spark, "rows bigint, size bigint")(
        _partition_prefix_sums
    ).asNondeterministic()
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sums_df = materialize(
        sorted_df.withColumns(
            {"range_no": spark_partition_id(), "own": sums_udf("size")}
        ),
        "ranges",
    )

    offsets, row_count, total_size = [], 0, 0
    for range_no, n, size in sorted(
        sums_df.groupBy("range_no").agg(count("*"), F.sum("size")).collect()
    ):
        offsets.append((range_no, row_count, total_size))
        row_count = row_count + n
        total_size = total_size + size

    offset_schema = {
        "range_no": "int",
        "earlier_rows": "bigint",
        "earlier_size": "bigint",
    }
    joined_df = sums_df.join(
        broadcast(literal_table(spark, offsets, offset_schema)), "range_no"
    )
    running_totals = (
        "earlier_rows + own.rows AS rows_before",
        "earlier_size + own.size AS size_before",
    )
    return joined_df.selectExpr(*df.columns, *running_totals), total_size
