"""File access from the executors' Python workers, using PyArrow file systems."""

from __future__ import annotations

import math
import re
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

_FILES_PER_TASK = 500


def open_filesystem(uri: str) -> fs.SubTreeFileSystem:
    """Return a PyArrow file system rooted at the given Hadoop directory URI."""
    scheme, host, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{host or ''}/"
    )
    return fs.SubTreeFileSystem(root.rstrip("/") + path, filesystem)


def can_open(uri: str) -> bool:
    try:
        open_filesystem(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def open_at_offset(
    filesystem: fs.FileSystem, path: str, offset: int = 0
) -> BufferedReader:
    file = BufferedReader(filesystem.open_input_file(path), buffer_size=2**16)
    file.seek(offset)
    return file


def plan_tasks(files: DataFrame) -> tuple[int, int]:
    """Return (number of tasks, bytes per task) based on the files' `size`, mirroring Spark's split sizing."""
    spark = files.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    open_cost_bytes = sql_conf.filesOpenCostInBytes()
    max_partition_bytes = sql_conf.filesMaxPartitionBytes()
    num_files, total_bytes = files.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    cores = spark.sparkContext.defaultParallelism
    task_bytes = min(
        max_partition_bytes, max(open_cost_bytes, math.ceil(total_bytes / cores), 1)
    )
    return (
        max(
            1,
            min(num_files, cores),
            math.ceil(total_bytes / task_bytes),
            num_files // _FILES_PER_TASK,
        ),
        task_bytes,
    )
