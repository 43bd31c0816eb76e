"""Read files in tasks planned from a listing DataFrame, so the file list is never collected to the driver.

Large files are split into byte ranges, and small files share a task. Each task buffers a few megabytes at a
time, or a single line or resource if that is larger.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.operators.sizes import without_size_estimate
from chartloom.runtime.scratch import materialize
from chartloom.runtime.stores import open_at_offset, open_filesystem, plan_tasks
from chartloom.sources.bundle_index import index_resources
from chartloom.sources.listing import RecordBatches, FolderTree

_CHUNK_BYTES = 2**22

# Batches of (line numbers, texts) from one file.
_TextBatches = Iterator[tuple[Sequence[int], list[bytes]]]


def _opened(uri: str, batches: RecordBatches) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield each row with its open file, positioned at the row's `first_byte` if present."""
    filesystem = open_filesystem(uri)
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            with open_at_offset(
                filesystem, row["file_path"], row.get("first_byte", 0)
            ) as file:
                yield row, file


def _read_splits(
    tree: FolderTree,
    splits_df: DataFrame,
    read_split: Callable[[BinaryIO, dict], _TextBatches],
) -> DataFrame:
    """Read each split with `read_split` and return (file_path, line_no, line_text, received_at)."""
    uri = tree.location.uri()

    def read_partition(batches: RecordBatches) -> RecordBatches:
        for row, file in _opened(uri, batches):
            for line_numbers, texts in read_split(file, row):
                file_metadata = {
                    name: pa.repeat(row[name], len(texts))
                    for name in ("file_path", "received")
                }
                yield pa.record_batch(
                    {
                        **file_metadata,
                        "no": pa.array(line_numbers, pa.int64()),
                        "text": texts,
                    }
                )

    input_df = without_size_estimate(
        splits_df.selectExpr(
            "* EXCEPT (received_at)", "unix_micros(received_at) received"
        )
    )
    return input_df.mapInArrow(
        read_partition, "file_path string, received bigint, no bigint, text binary"
    ).selectExpr(
        "file_path",
        "no AS line_no",
        "string(text) AS line_text",
        "timestamp_micros(received) AS received_at",
    )


def _read_range_lines(file: BinaryIO, part: dict) -> _TextBatches:
    """Yield the full line after each newline in a byte range. The first range also yields the file's first line."""
    start = part["first_byte"]
    stop = part["stop"]
    line_no = part["earlier_breaks"] + 1
    if start:
        if not file.readline(stop - start).endswith(b"\n"):
            return
        line_no += 1
    while (remaining_bytes := stop - file.tell()) >= 0:
        chunk = file.read(min(remaining_bytes, _CHUNK_BYTES)) + file.readline()
        if line_no == 1:
            chunk = chunk.removeprefix(BOM_UTF8)
        elif not chunk:
            return
        lines = chunk.removesuffix(b"\n").split(b"\n")
        yield range(line_no, line_no + len(lines)), lines
        line_no += len(lines)


def read_lines(tree: FolderTree, files_df: DataFrame) -> DataFrame:
    """Read the listed files as (file_path, line_no, line_text, received_at). An empty file gives one empty line.

    A first pass counts the newlines in all but the last range of each file to derive each range's line numbers.
    """
    uri, (num_tasks, task_bytes) = tree.location.uri(), plan_tasks(files_df)
    offsets_expr = (
        f"explode(sequence(0L, greatest(size - 1, 0), {task_bytes}L)) AS first_byte"
    )
    ranges_df = files_df.selectExpr("*", offsets_expr).selectExpr(
        "*", f"least(first_byte + {task_bytes}, size) AS stop"
    )

    def count_newlines(batches: RecordBatches) -> RecordBatches:
        for byte_range, file in _opened(uri, batches):
            read_sizes = (
                min(_CHUNK_BYTES, task_bytes - offset)
                for offset in range(0, task_bytes, _CHUNK_BYTES)
            )
            num_newlines = sum(file.read(size).count(b"\n") for size in read_sizes)
            yield pa.RecordBatch.from_pylist([{**byte_range, "breaks": num_newlines}])

    non_final_ranges_df = (
        ranges_df.where("stop < size")
        .select("file_path", "first_byte")
        .repartition(num_tasks)
    )
    counts_df = non_final_ranges_df.mapInArrow(
        count_newlines, "file_path string, first_byte bigint, breaks bigint"
    )
    preceding_window = "PARTITION BY file_path ORDER BY first_byte ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    splits_df = ranges_df.join(
        counts_df, ["file_path", "first_byte"], "left"
    ).selectExpr(
        *ranges_df.columns,
        f"coalesce(sum(breaks) OVER ({preceding_window}), 0) AS earlier_breaks",
    )
    return _read_splits(
        tree, materialize(splits_df, "ranges").repartition(num_tasks), _read_range_lines
    )


def read_bodies(tree: FolderTree, files_df: DataFrame) -> DataFrame:
    """Read each listed file as a single (file_path, body, received_at) row."""
    texts_df = _read_splits(
        tree,
        files_df.repartition(plan_tasks(files_df)[0]),
        lambda file, _: [([1], [file.read()])],
    )
    return texts_df.selectExpr("file_path", "line_text AS body", "received_at")


def _read_chunk_resources(file: BinaryIO, stretch: dict) -> _TextBatches:
    if not stretch["places"]:
        yield [1], [stretch["fault"].encode()]
        return
    positions, starts, stops = zip(*stretch["places"], strict=True)
    file.seek(starts[0])
    data = file.read(stops[-1] - starts[0])
    yield positions, [
        data[start - starts[0] : stop - starts[0]]
        for _, start, stop in stretch["places"]
    ]


def read_entries(tree: FolderTree, files_df: DataFrame) -> DataFrame:
    """Read resources from JSON files of any size into the `read_lines` schema, numbered by entry position.

    A single task validates each file and indexes its resource offsets. The resources are then read verbatim, in
    parallel. A non-Bundle file gives one resource, and a Bundle with no resources gives one empty line. A file
    that is not a valid JSON object gives one error line with the failing offset, and none of its entries.
    """
    uri, (num_tasks, _) = tree.location.uri(), plan_tasks(files_df)

    def index_files(batches: RecordBatches) -> RecordBatches:
        for row, file in _opened(uri, batches):
            for attempt, spans, error in index_resources(file, _CHUNK_BYTES):
                chunk_batch = pa.RecordBatch.from_pylist(
                    [{**row, "attempt": attempt, "fault": error}]
                )
                yield chunk_batch.append_column(
                    "places", pa.array([spans], pa.list_(pa.list_(pa.int64())))
                )

    schema = (
        "file_path string, attempt bigint, fault string, places array<array<bigint>>"
    )
    chunks_df = materialize(
        files_df.select("file_path")
        .repartition(num_tasks)
        .mapInArrow(index_files, schema),
        "stretches",
    )
    last_attempts_df = (
        chunks_df.groupBy("file_path").max("attempt").toDF("file_path", "attempt")
    )
    indexed_files_df = last_attempts_df.join(files_df, "file_path")
    return _read_splits(
        tree,
        chunks_df.join(indexed_files_df, ["file_path", "attempt"]).repartition(
            num_tasks
        ),
        _read_chunk_resources,
    )
