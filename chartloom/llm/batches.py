"""Helpers for running NumPy code over Arrow batches on executors with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from chartloom.runtime.workers import ship_library

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 2 * 1024 * 1024


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def batch_udf(spark: SparkSession, return_type: str) -> Callable:
    """Ship this library to the executors, then return an `arrow_udf` decorator."""
    ship_library(spark)
    return arrow_udf(return_type)


def _release_arrow_memory() -> None:
    """Release unused Arrow pool memory. Workers outlive their tasks, so it would keep counting against the executor."""
    pa.default_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a few megabytes each to bound memory use, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(texts)]):
        yield slice(start, stop)
        _release_arrow_memory()


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `min_rows` rows; the last table may have fewer."""
    buffer: list[pa.RecordBatch] = []
    row_count = 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
    _release_arrow_memory()
