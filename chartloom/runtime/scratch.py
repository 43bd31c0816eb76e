"""Intermediate tables, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chartloom.runtime.filesystem import ManagedFolder

_run_folders: dict[tuple[str, str], ManagedFolder] = {}
_current_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def get_run_folder(spark: SparkSession) -> ManagedFolder:
    """Return this application's subdirectory of the checkpoint directory, which is deleted on exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _run_folders:
        folder = ManagedFolder(spark, checkpoint_dir)
        folder.remove_at_exit()
        _run_folders[key] = folder
    return _run_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing `scratch_scope` or the application ends."""
    return f"{(_current_scope.get() or get_run_folder(spark)).path}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running jobs do not run out of storage."""
    folder = ManagedFolder(spark, get_run_folder(spark).path)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write `df` to scratch space as Parquet and read it back, so that it is computed only once.

    Besides truncating the lineage, this enables column pruning downstream and gives the optimiser accurate
    size statistics. Set `compact` to compress with Zstandard, which suits text-heavy data.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(
        path,
        partitionBy=list(partition_by) or None,
        compression="zstd" if compact else None,
    )
    return spark.read.schema(df.schema).parquet(path)
