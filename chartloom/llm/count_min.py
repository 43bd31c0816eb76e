"""A distributed count-min sketch that scales with its input and is never held on a single machine.

The sketch is split into stripes, with all counters for a key in the same stripe. Each input partition builds a
sparse local sketch that stores only nonzero counters. One task per stripe merges the local sketches and reports
back to each partition which of its counters reached two. Even a hot key that makes up a third of the input is
therefore shuffled only once per partition, and nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chartloom.llm.batches import Batches, map_batches
from chartloom.llm.hashing import mix64
from chartloom.runtime.scratch import materialize

_KEYS_PER_PARTITION = 2**19


@dataclass(frozen=True)
class SketchShape:
    """Sketch dimensions: one stripe per `keys_per_stripe` keys, each with `depth` rows of `width` counters.

    With the defaults, about 1 in 4,000 unique keys is falsely flagged as repeated, regardless of input size.
    """

    depth: int = 2
    width: int = 2**25
    keys_per_stripe: int = 2**19

    @property
    def stripe_counters(self) -> int:
        return self.depth * self.width

    def counters(
        self, keys: pa.Array | pa.ChunkedArray, num_stripes: int
    ) -> np.ndarray:
        """Return the global counter index for each sketch row and each key in the flattened `keys` lists."""
        hashes = mix64(pc.list_flatten(keys).to_numpy().view(np.uint64))
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        columns = mix64(hashes + rows) % self.width
        return (
            hashes % num_stripes * self.stripe_counters + rows * self.width + columns
        ).astype(np.int64)


def _assign_partition_ids(batches: Batches) -> Batches:
    """Add a `partition` id that groups consecutive rows into chunks with a bounded number of keys."""
    base_id = TaskContext.get().partitionId() << 32
    keys_seen = 0
    for batch in batches:
        key_counts = pc.list_value_length(batch["keys"]).to_numpy().astype(np.int64)
        partition_ids = (
            base_id + (keys_seen + np.cumsum(key_counts)) // _KEYS_PER_PARTITION
        )
        yield batch.append_column("partition", pa.array(partition_ids))
        keys_seen += int(key_counts.sum())


def _build_partition_sketches(
    df: DataFrame, shape: SketchShape, num_stripes: int
) -> DataFrame:
    """Return the nonzero counter indices (`places`) and their `counts`, capped at two, per partition and stripe."""

    def build_sketches(batches: Batches) -> Batches:
        for batch in batches:
            for partition_id in batch["partition"].unique():
                keys = batch["keys"].filter(pc.equal(batch["partition"], partition_id))
                counters, counts = np.unique(
                    shape.counters(keys, num_stripes), return_counts=True
                )
                stripe_ids, indices = np.divmod(counters, shape.stripe_counters)
                unique_stripes, starts = np.unique(stripe_ids, return_index=True)
                offsets = np.append(starts, len(stripe_ids))
                yield pa.record_batch(
                    {
                        "partition": pa.repeat(partition_id, len(unique_stripes)),
                        "stripe": unique_stripes,
                        "places": pa.ListArray.from_arrays(
                            offsets, pa.array(indices, pa.int32())
                        ),
                        "counts": pa.ListArray.from_arrays(
                            offsets, np.minimum(counts, 2).astype(np.int8)
                        ),
                    }
                )

    schema = "partition bigint, stripe bigint, places array<int>, counts array<tinyint>"
    return map_batches(df.select("partition", "keys"), build_sketches, schema)


def _find_saturated_counters(sketches: DataFrame, shape: SketchShape) -> DataFrame:
    """Merge the sketches and return each partition's `counters` whose merged count is at least two."""

    def merge_stripe(stripe: pa.Table) -> pa.Table:
        indices, counts = (
            pc.list_flatten(stripe[name]).to_numpy() for name in ("places", "counts")
        )
        _, inverse = np.unique(indices, return_inverse=True)
        saturated = np.flatnonzero(np.bincount(inverse, counts)[inverse] >= 2)
        end_offsets = np.cumsum(pc.list_value_length(stripe["places"]).to_numpy())
        global_indices = (
            indices[saturated].astype(np.int64)
            + stripe["stripe"][0].as_py() * shape.stripe_counters
        )
        counters = pa.ListArray.from_arrays(
            np.append(0, np.searchsorted(saturated, end_offsets)), global_indices
        )
        result = pa.table({"partition": stripe["partition"], "counters": counters})
        return result.filter(pc.greater(pc.list_value_length(counters), 0))

    return sketches.groupBy("stripe").applyInArrow(
        merge_stripe, "partition bigint, counters array<bigint>"
    )


def estimate_repeats(df: DataFrame, shape: SketchShape) -> DataFrame:
    """Return the rows with at least one possibly repeated key, replacing `keys` with `is_repeated` flags.

    `keys` must be an array of non-null bigints. A key is flagged if the minimum of its counters is at least two.
    Counters can only overestimate, so there are a few false positives but no false negatives.
    """
    passthrough_schema = df.drop("keys").schema
    schema = f"{df.schema.toDDL()}, partition bigint"
    partitioned = materialize(map_batches(df, _assign_partition_ids, schema), "keys")
    total_keys = partitioned.selectExpr("coalesce(sum(size(keys)), 0)").first()[0]
    num_stripes = max(1, math.ceil(total_keys / shape.keys_per_stripe))

    def flag_repeats(partition: pa.Table, saturated: pa.Table) -> pa.Table:
        saturated_ids = pc.list_flatten(saturated["counters"]).combine_chunks()
        hits_by_row = [
            pc.is_in(pa.array(row), saturated_ids)
            for row in shape.counters(partition["keys"], num_stripes)
        ]
        flags = np.all(
            [row.to_numpy(zero_copy_only=False) for row in hits_by_row], axis=0
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(partition["keys"]).to_numpy())
        )
        has_repeat = np.diff(np.append(0, np.cumsum(flags))[offsets]) > 0
        flag_lists = pa.ListArray.from_arrays(offsets, flags)
        return (
            partition.select(passthrough_schema.names)
            .append_column("is_repeated", flag_lists)
            .filter(has_repeat)
        )

    saturated_counters = _find_saturated_counters(
        _build_partition_sketches(partitioned, shape, num_stripes), shape
    )
    cogrouped = partitioned.groupBy("partition").cogroup(
        saturated_counters.groupBy("partition")
    )
    return cogrouped.applyInArrow(
        flag_repeats, f"{passthrough_schema.toDDL()}, is_repeated array<boolean>"
    )
