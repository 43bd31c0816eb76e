"""Split a corpus into contiguous shards of approximately equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, xxhash64

from chartloom.llm.prefix_sums import with_running_totals
from chartloom.llm.text import text_or_empty

# Each shard's first row offset is broadcast, so the shard count must be bounded.
MAX_SHARDS = 1_000_000


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add `size`, a zero-based `shard`, and a consecutive zero-based `slot` within the shard to each row.

    A document's size is its UTF-8 byte length plus one byte for a separator. Documents are ordered by `doc_id`
    and their cumulative size is divided into equal byte ranges. Each document is assigned whole to the range
    containing its midpoint, so a shard deviates from the target size by at most the longest document. A
    document larger than the target size may leave a shard empty.

    Null text is treated as empty. Null ids sort first, rows with the same id are ordered by text hash, and
    duplicate rows each get a slot. Existing `size`, `shard` and `slot` columns are replaced; all others are
    preserved. Empty input returns no rows. The text is shuffled once.
    """
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    sized_df = docs.drop("size", "shard", "slot").select(
        struct("*").alias("row"),
        "doc_id",
        xxhash64("text").alias("content"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
    )
    offsets_df, total_bytes = with_running_totals(sized_df, ["doc_id", "content"])
    doubled_midpoint = "CAST(2 * size_before + size AS decimal(20, 0))"
    sharded_df = offsets_df.selectExpr(
        "*",
        f"int({doubled_midpoint} * {shards} div {2 * max(total_bytes, 1)}) AS shard",
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot_expr = "rows_before - first_row AS slot"
    return sharded_df.join(broadcast(shard_starts_df), "shard").selectExpr(
        "row.*", "size", "shard", slot_expr
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write Parquet partitioned by `shard` to `path`, which must not exist, and return the written data."""
    sharded_df = assign_shards(docs, shards)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
