"""Size estimates for choosing join and partitioning strategies, based mainly on input file sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Spark's default minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Maximum build-side data per task. With keys and slots, the hash table is about three times this size.
_MOST_HASHED_BYTES = 32 * 1024 * 1024


def _scanned_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of all source tables that `rows` reads."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether `rows` is an untransformed table scan, so its file size is an accurate size estimate."""
    return rows._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is known to be within `spark.sql.autoBroadcastJoinThreshold`.

    The optimiser's estimate allows for joins that multiply rows, but merely guesses what share of a file
    the chosen columns are. So all the files that the table is made from must be within the limit too.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if _scanned_bytes(table) > threshold:
        return False
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def fits_hash_join(table: DataFrame) -> bool:
    """Return whether the table is small enough to be the build side of a shuffled hash join.

    Assumes unique keys and only string and numeric columns. Unlike a sort, a hash table cannot spill, so
    this measures the uncompressed values instead of relying on file sizes.
    """
    length_exprs = (
        f"coalesce(octet_length(`{name}`), 0L)"
        for name, dtype in table.dtypes
        if dtype == "string"
    )
    row_size_expr = " + ".join([f"{16 * len(table.columns)}L", *length_exprs])
    (total_bytes,) = table.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()
    return total_bytes <= _MOST_HASHED_BYTES * int(
        table.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def repartition_if_small(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance rows before expensive processing if their scan would leave most cores idle.

    Larger input is returned unchanged, so this never adds a shuffle at scale.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = _scanned_bytes(rows) < parallelism * _MIN_SPLIT_BYTES // 2
    return rows.hint("rebalance", *keys) if is_small else rows


def without_size_estimate(rows: DataFrame) -> DataFrame:
    """Drop size statistics so the optimiser treats the DataFrame as large, preserving rows and partitions.

    Otherwise, data read from a list of file paths inherits the list's small estimate and may be broadcast.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )
