"""List a directory tree as a DataFrame.

Spark's built-in listing is held on the driver and skips files and directories whose names start with `_` or `.`.
Every input file must be accounted for regardless of its name, so the executors traverse the tree instead.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from chartloom.operators.frames import literal_table, union_all
from chartloom.runtime.filesystem import Location, list_scanned_files
from chartloom.runtime.scratch import materialize
from chartloom.runtime.stores import can_open, open_filesystem
from chartloom.runtime.workers import ship_library

# After this many folders, a walk returns the unvisited ones so they can be redistributed across tasks.
_MAX_FOLDERS_PER_WALK = 256
_FILES_PER_BATCH = 1000

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
    }
)

RecordBatches = Iterable[pa.RecordBatch]


def _walk(filesystem: fs.FileSystem, folder: str) -> Iterator[dict]:
    """Yield the files under a folder breadth-first, then any unvisited folders as rows without a `size`."""
    queue = deque([folder])
    for _ in range(_MAX_FOLDERS_PER_WALK):
        for entry in (
            filesystem.get_file_info(fs.FileSelector(queue.popleft())) if queue else ()
        ):
            if entry.is_file:
                yield {
                    "file_path": entry.path,
                    "size": entry.size,
                    "received_at": entry.mtime,
                }
            elif entry.type == fs.FileType.Directory:
                queue.append(entry.path)
    yield from ({"file_path": path} for path in queue)


class FolderTree:
    """A directory tree with files identified by relative path. `is_open` is false if only Spark can read it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.location = Location(spark, folder)
        self.is_open = can_open(self.location.uri())

    def path_of(self, uri_expr: str) -> str:
        """Return SQL that converts a file URI to a relative path. Plus signs are not decoded as spaces."""
        decoded_path = f"url_decode(replace(regexp_replace({uri_expr}, '^[^/]+:(//[^/]*)?', ''), '+', '%2B'))"
        return f"substr({decoded_path}, {len(self.location.absolute_path().rstrip('/')) + 2})"

    def list_files(self) -> DataFrame:
        """List all files recursively as (file_path, size, received_at)."""
        uri = self.location.uri()
        if not self.location.exists():
            raise FileNotFoundError(uri)
        if not self.is_open:
            return self._list_by_scan()

        def list_partition(batches: RecordBatches) -> RecordBatches:
            filesystem = open_filesystem(uri)
            folders = (
                folder for batch in batches for folder in batch["file_path"].to_pylist()
            )
            for rows in batched(
                (row for folder in folders for row in _walk(filesystem, folder)),
                _FILES_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)

        ship_library(self.spark)
        folders_df = literal_table(self.spark, [("",)], {"file_path": "string"})
        file_dfs = []
        while True:
            entries = materialize(
                folders_df.mapInArrow(
                    list_partition, from_arrow_schema(_LISTING_SCHEMA)
                ),
                "listing",
            )
            file_dfs.append(entries.where("size IS NOT NULL"))
            unvisited = entries.where("size IS NULL")
            if unvisited.isEmpty():
                return union_all(file_dfs)
            folders_df = unvisited.repartition(
                self.spark.sparkContext.defaultParallelism, "file_path"
            )

    def _list_by_scan(self) -> DataFrame:
        """List files with a Spark scan, for stores only Spark can read. Raise if a hidden input file is found."""
        if hidden_path := self.location.find("{[_.]*json,[_.]*/*}"):
            raise OSError(
                f"{hidden_path} is hidden from Spark, and nothing else can read this store; rename it"
            )
        scan = self.spark.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        ).drop("content")
        non_empty_files = scan.selectExpr(
            "*", f"{self.path_of('_metadata.file_path')} AS file_path"
        )
        all_paths = list_scanned_files(scan).selectExpr(
            f"{self.path_of('uri')} AS file_path"
        )
        listing = all_paths.join(non_empty_files, "file_path", "left").selectExpr(
            "file_path",
            "coalesce(length, 0) AS size",
            "coalesce(modificationTime, current_timestamp()) AS received_at",
        )
        return materialize(listing, "listing")
