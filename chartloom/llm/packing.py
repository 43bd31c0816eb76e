"""Pack tokenised documents into training sequences with minimal padding.

Documents are tokenised once, and those longer than a sequence are split into chunks. Karmarkar-Karp
differencing then partitions each pool of chunks into sequences of near-equal length, splitting chunks further
if the sequences would be underfilled.

`pack_documents` pools consecutive rows, so it preserves the order of a data mix and needs no shuffle.
`chunk_documents` followed by `pack_chunks` pools by hash instead, which makes the result independent of the
storage layout. `assemble_sequences` concatenates and pads the token ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lit, pmod
from pyspark.sql.types import LongType, StructField, StructType

from chartloom.llm.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    iter_text_slices,
)
from chartloom.llm.differencing import pack_with_splitting, pack_windows
from chartloom.llm.tokenizer import Tokenizer
from chartloom.operators.frames import exprs
from chartloom.runtime.scratch import materialize
from chartloom.runtime.workers import ship_library

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def _tokenize_and_chunk(
    docs: pa.RecordBatch, tokenizer: Tokenizer, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, bounds = tokenizer.encode(docs["text"])
    ids = np.insert(ids, bounds[1:], end_id).astype(_ID_TYPE, copy=False)
    doc_tokens = np.diff(bounds) + 1

    chunk_counts = -(-doc_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(docs)), chunk_counts)
    start = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    ) * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    offsets = np.cumulative_sum(length, include_initial=True) * _ID_TYPE.itemsize
    id_bytes = pa.Array.from_buffers(
        pa.large_binary(), len(doc_idx), [None, *map(pa.py_buffer, (offsets, ids))]
    )
    columns = [
        docs["doc_id"].take(doc_idx),
        start,
        length,
        doc_tokens[doc_idx],
        id_bytes.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append `end_id` and split the result into chunks of at most `capacity` tokens.

    Returns (doc_id, start, length, doc_tokens, ids), where `ids` holds little-endian unsigned 32-bit integers.
    A null or empty text yields only `end_id`, and long texts are never truncated. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield _tokenize_and_chunk(batch[row_slice], tokenizer, capacity, end_id)

    return map_batches(
        docs.selectExpr("bigint(doc_id)", "text"), chunk_batches, _PIECE_SCHEMA
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an `ids_crc32` column after `length`, so readers can verify the token ids of each packed chunk."""
    insert_at = chunks.columns.index("length") + 1
    return chunks.select(
        *chunks.columns[:insert_at],
        crc32("ids").alias("ids_crc32"),
        *chunks.columns[insert_at:],
    )


def _pack_pool(
    pool: pa.Table, capacity: int, sequence_ids: Iterator[int]
) -> list[pa.RecordBatch]:
    """Assign each chunk in a pool a sequence and an offset. Chunks can be split further only if they have `ids`."""
    lengths = pool["length"].to_pylist()
    has_ids = "ids" in pool.column_names
    if has_ids:
        windows = pack_with_splitting(lengths, capacity)
    else:
        windows = [
            [(i, 0, lengths[i]) for i in indices]
            for indices in pack_windows(lengths, capacity)
        ]
    placements = [
        (*span, sequence_id, offset)
        for window, sequence_id in zip(
            sorted(map(sorted, windows)), sequence_ids, strict=False
        )
        for span, offset in zip(
            window, accumulate((span[2] for span in window), initial=0), strict=False
        )
    ]
    chunk_idx, span_start, length, *placement = np.array(placements).T
    columns = dict(zip(pool.column_names, pool.take(chunk_idx).columns, strict=True))
    columns |= {"start": pc.add(columns["start"], span_start), "length": length}
    if has_ids and len(chunk_idx) > len(pool):
        id_arrays = (
            np.frombuffer(id_bytes.as_buffer(), _ID_TYPE) for id_bytes in columns["ids"]
        )
        columns["ids"] = [
            ids[i : i + n].tobytes()
            for ids, i, n in zip(id_arrays, span_start, length, strict=True)
        ]
    return pa.table(
        columns | dict(zip(_PLACEMENT_COLUMNS, placement, strict=True))
    ).to_batches()


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    pool_size: int = 1024,
) -> DataFrame:
    """Chunk documents as in `chunk_documents` and assign each chunk a `sequence_id` and a contiguous `offset`.

    Some chunks are split further. A pool holds about `pool_size` chunks from consecutive rows of one file, so
    a sequence never spans two shards of a stored mix. Sequence ids are unique and increase with row order
    within a task. Null, empty and long texts, duplicate rows and other columns are handled as in
    `chunk_documents`. Empty input returns no rows.
    """

    def chunk_by_file(batches: Batches) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            for file in rows["file"].unique():
                yield file, _tokenize_and_chunk(
                    rows.filter(pc.equal(rows["file"], file)),
                    tokenizer,
                    capacity,
                    end_id,
                )

    def pack_partition(batches: Batches) -> Batches:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for _, file_chunks in groupby(chunk_by_file(batches), key=lambda item: item[0]):
            for pool in coalesce_batches(
                (chunks for _, chunks in file_chunks), pool_size
            ):
                yield from _pack_pool(pool, capacity, sequence_ids)

    texts = docs.selectExpr(
        "bigint(doc_id)", "text", "xxhash64(input_file_name()) AS file"
    )
    return map_batches(
        texts, pack_partition, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def pack_chunks(chunks: DataFrame, capacity: int, pool_size: int = 2048) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, contiguous from 0 and within `capacity`.

    Chunks are identified by `doc_id`, `start` and `length`, which also break ties, so the result does not
    depend on the storage layout. Duplicate chunks are each packed, and empty input returns no rows. Other
    columns are passed through, but existing `sequence_id` and `offset` columns are overwritten. Chunks with
    `ids` may be split further.

    A task holds one pool of about `pool_size` chunks at a time. Sequence ids are unique but not consecutive.
    """
    materialized = materialize(chunks.drop(*_PLACEMENT_COLUMNS), "pieces")
    num_pools = max(1, math.ceil(materialized.count() / pool_size))

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(key[0].as_py(), num_pools)
        for table in coalesce_batches(batches, 2 * pool_size):
            rows = table.drop_columns("sequence_id")
            rows = rows.sort_by(
                [
                    ("length", "descending"),
                    ("doc_id", "ascending"),
                    ("start", "ascending"),
                ]
            )
            yield from _pack_pool(rows, capacity, sequence_ids)

    ship_library(chunks.sparkSession)
    schema = StructType(
        [
            *materialized.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    pooled = materialized.withColumn(
        "sequence_id", pmod(F.hash("doc_id", "start"), lit(num_pools))
    )
    # Assign pools to partitions round-robin, since hash partitioning a small number of pools would cause skew.
    num_partitions = min(
        num_pools, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pooled.repartitionById(num_partitions, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate the `ids` of packed chunks into (sequence_id, n_tokens, piece_lengths, ids) rows.

    A sequence is padded to `capacity` unless its length is a power of two, in which case it can be batched as is.
    """
    pad_hex = f"'{np.array(pad_id, _ID_TYPE).tobytes().hex()}'"
    padding_sql = f"unhex(repeat({pad_hex}, if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))))"
    chunks_sql = "sort_array(collect_list(struct(offset, length, ids))) AS pieces"
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(*exprs("sum(length) AS n_tokens", chunks_sql))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.length AS piece_lengths",
            f"concat(aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)), {padding_sql}) AS ids",
        )
    )
