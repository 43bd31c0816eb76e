"""Tests that shards are contiguous, balanced and complete."""

from __future__ import annotations

import zlib
from collections import Counter

from chartloom.llm import queries
from chartloom.llm.sharding import write_shards
from tests.llm.corpus import documents, make_edge_case_rows, with_colliding_columns
from tests.support import collect_sorted


def brute_force(rows, num_shards):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    contents = [(row[0], (row[1] or "").encode()) for row in sorted_rows]
    total_size = sum(len(content) + 1 for _, content in contents)
    offset = 0
    next_slot = Counter()
    for doc_id, content in contents:
        size = len(content) + 1
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield doc_id, size, zlib.crc32(content), "bytes", shard, next_slot[shard], None
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1


def test_sample_corpus_shards_match_sequential_reference(
    large_spark, sample, sample_sql
):
    actual = collect_sorted(queries.balanced_shards(large_spark, sample))
    assert actual == [
        *brute_force(
            collect_sorted(sample_sql.run("SELECT doc_id, text FROM documents")), 16
        )
    ]
    shard_sizes = Counter()
    for _, size, _, _, shard, *_ in actual:
        shard_sizes[shard] += size
    assert all(
        abs(shard_sizes[i] - shard_sizes.total() / 16) <= max(row[1] for row in actual)
        for i in range(16)
    )


def test_write_shards_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    docs_df = with_colliding_columns(documents(spark, make_edge_case_rows()))
    written = write_shards(docs_df, f"{tmp_path}/shards", 4).toArrow()
    assert collect_sorted(written, "doc_id", "text", "row") == collect_sorted(
        docs_df, "doc_id", "text", "row"
    )
    expected = [
        (doc_id, size, shard, slot)
        for doc_id, size, _, _, shard, slot, _ in brute_force(make_edge_case_rows(), 4)
    ]
    assert collect_sorted(written, "doc_id", "size", "shard", "slot") == expected
