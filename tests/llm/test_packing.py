"""Tests that sequence packing preserves all tokens, respects the length limit and minimizes padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartloom.llm import queries, settings
from chartloom.llm.differencing import balance, pack_with_splitting, pack_windows
from chartloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_chunks,
)
from chartloom.llm.tokenizer import load_tokenizer
from tests.llm.corpus import documents, make_edge_case_rows, with_colliding_columns
from tests.llm.test_tokens import load_reference_encoder
from tests.support import make_df, collect_sorted


def test_differencing_matches_known_partitions():
    assert [load for load, _ in balance([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_pack_windows_adds_windows_until_all_items_fit():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert pack_windows([], 10) == []
    with pytest.raises(ValueError):
        pack_windows([11], 10)

    rng = random.Random(2)
    for low, high in [(1, 100), (34, 34), (51, 100), (100, 100), (1, 3), (30, 55)]:
        lengths = [rng.randint(low, high) for _ in range(300)]
        windows = pack_windows(lengths, 100)
        assert sorted(i for window in windows for i in window) == list(range(300))
        assert all(sum(lengths[i] for i in window) <= 100 for window in windows)


@pytest.mark.parametrize(
    ("low", "high"), [(1100, 1100), (1025, 1500), (700, 700), (1950, 2000), (1, 400)]
)
def test_splits_poorly_fitting_items_to_reduce_padding(low, high):
    rng = random.Random(3)
    lengths = [rng.randint(low, high) for _ in range(1000)]
    windows = pack_with_splitting(lengths, 2048)
    assert all(sum(length for *_, length in window) <= 2048 for window in windows)
    assert sum(lengths) / (2048 * len(windows)) > 0.975

    covered = [0] * len(lengths)
    chunks = sorted(chunk for window in windows for chunk in window)
    for i, start, length in chunks:
        assert start == covered[i] and length > 0
        covered[i] += length
    assert covered == lengths and len(chunks) <= len(lengths) * (1 if low == 1 else 3)


def test_equal_length_documents_pack_densely_without_mixing_input_files(
    spark, tmp_path
):
    text = " ".join(["the", "of", "and", "to", "in"] * 11)
    for shard in (0, 1):
        docs_df = documents(
            spark, [(1000 * shard + i, text) for i in range(200)], partitions=1
        )
        with_colliding_columns(docs_df, ["file", "ids", "offset"]).write.parquet(
            str(tmp_path), mode="append"
        )
    tokenizer = load_tokenizer(settings.PACKING_TOKENIZER)
    packed_df = pack_documents(
        spark.read.parquet(str(tmp_path)).coalesce(1), tokenizer, 100, 1
    )

    token_ids = defaultdict(list)
    shards_by_sequence = defaultdict(set)
    for doc_id, _, chunk, sequence_id in collect_sorted(
        packed_df, "doc_id", "start", "ids", "sequence_id"
    ):
        token_ids[doc_id] += np.frombuffer(chunk, "<u4").tolist()
        shards_by_sequence[sequence_id].add(doc_id // 1000)
    assert (
        list(token_ids.values())
        == [[*load_reference_encoder(settings.PACKING_TOKENIZER)(text), 1]] * 400
    )
    assert 400 * 56 / (100 * len(shards_by_sequence)) > 0.97 and {
        len(shards) for shards in shards_by_sequence.values()
    } == {1}


def test_sample_corpus_packs_densely_without_losing_tokens(spark, sample, sample_sql):
    encode = load_reference_encoder(settings.PACKING_TOKENIZER)
    rows = collect_sorted(sample_sql.run("SELECT doc_id, text FROM documents"))
    token_ids = {
        doc_id: np.array([*encode(text or ""), 1], "<u4") for doc_id, text in rows
    }

    covered = Counter()
    chunks_by_sequence = defaultdict(list)
    for doc_id, start, length, crc, total, sequence_id, offset in collect_sorted(
        queries.packed_pieces(spark, sample)
    ):
        assert (start, total, crc) == (
            covered[doc_id],
            len(token_ids[doc_id]),
            zlib.crc32(token_ids[doc_id][start : start + length]),
        )
        covered[doc_id] += length
        chunks_by_sequence[sequence_id].append((offset, length))
    assert covered == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for chunks in chunks_by_sequence.values():
        offsets, lengths = np.array(sorted(chunks)).T
        assert (offsets == lengths.cumsum() - lengths).all() and lengths.sum() <= 2048
    assert covered.total() / (2048 * len(chunks_by_sequence)) > 0.97


@pytest.mark.parametrize(
    "pack", [pack_documents, lambda *args: pack_chunks(chunk_documents(*args), 100)]
)
def test_edge_case_documents_round_trip_through_padded_sequences(spark, pack):
    docs_df = with_colliding_columns(documents(spark, make_edge_case_rows()))
    packed_df = pack(docs_df, load_tokenizer(settings.PACKING_TOKENIZER), 100, 1)
    sequences = {}
    for sequence_id, num_tokens, lengths, token_ids in collect_sorted(
        assemble_sequences(packed_df, 100, pad_id=7)
    ):
        sequences[sequence_id] = np.frombuffer(token_ids, "<u4").tolist()
        assert sum(lengths) == num_tokens
        assert sequences[sequence_id][num_tokens:] == [7] * (
            0 if num_tokens.bit_count() == 1 else 100 - num_tokens
        )

    actual = Counter()
    for doc_id, start, length, sequence_id, offset in collect_sorted(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        actual.update(
            (doc_id, *token)
            for token in enumerate(
                sequences[sequence_id][offset : offset + length], start
            )
        )
    encode = load_reference_encoder(settings.PACKING_TOKENIZER)
    assert actual == Counter(
        (row[0], *token)
        for row in make_edge_case_rows()
        for token in enumerate([*encode(row[1] or ""), 1])
    )


def test_pack_chunks_is_independent_of_partitioning_and_handles_duplicates(
    spark, large_spark
):
    rows = [(doc_id, 0, 1 + doc_id % 9, "stale") for doc_id in range(300)] + [
        (7, 0, 8, "stale")
    ] * 30
    schema = "doc_id bigint, start bigint, length bigint, offset string"
    baseline = collect_sorted(
        pack_chunks(make_df(spark, schema, rows), 20, pool_size=50)
    )
    assert baseline == collect_sorted(
        pack_chunks(
            make_df(large_spark, schema, rows[::-1]).repartition(5), 20, pool_size=50
        )
    )
    assert len({(sequence_id, offset) for *_, sequence_id, offset in baseline}) == len(
        rows
    )
