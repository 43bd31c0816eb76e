"""Tests for source mixing: per-source targets, shard quotas and sampled output."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from chartloom.llm import queries, settings
from chartloom.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_sources,
    build_mixed_documents,
    compute_shard_quota,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted


def compute_capped_allocation(sizes, weights):
    """Cap targets at three times the source size and redistribute the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[i] for i in capped)
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [
            3 * sizes[i] if i in capped else remaining * w / uncapped_weight
            for i, w in enumerate(weights)
        ]
        over_cap = {i for i, target in enumerate(targets) if target > 3 * sizes[i]}
        if not over_cap:
            return targets
        capped |= over_cap


def assert_valid_allocation(usage, rows):
    assert Counter(row[:2] for row in usage) == Counter(
        (r[0], len((r[1] or "").encode().split())) for r in rows
    )
    by_source = defaultdict(list)
    for _, size, source_size, target, sampled_words, source, *_ in usage:
        by_source[source].append((size, source_size, target, sampled_words))
    groups = [
        by_source[source]
        for source in sorted(by_source, key=lambda name: (name is None, name))
    ]
    totals = [sum(size for size, *_ in group) for group in groups]
    weights = [weight for weight, _ in zip(cycle((5, 2, 1)), groups)]
    for group, total, expected_target in zip(
        groups, totals, compute_capped_allocation(totals, weights), strict=True
    ):
        sizes, source_sizes, targets, sampled_words = zip(*group, strict=True)
        assert set(source_sizes) == {total} and targets == pytest.approx(
            [expected_target] * len(group)
        )
        assert all(
            0 <= num_words <= 3 * size
            for num_words, size in zip(sampled_words, sizes, strict=True)
        )
        assert abs(sum(sampled_words) - expected_target) <= 0.5 + 1e-6


def test_capped_targets_match_iterative_redistribution():
    rng = np.random.default_rng(1)
    for _ in range(200):
        sizes = (rng.integers(0, 10, 7) ** 4).tolist()
        weights = rng.integers(1, 6, 7).tolist()
        assert compute_capped_targets(sizes, weights, sum(sizes), 3) == pytest.approx(
            compute_capped_allocation(sizes, weights)
        )
    assert compute_capped_targets([10, 10], [1, 0], 100, 3) == [30, 0]


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shard_quotas_are_balanced_and_assign_each_block_once(shards):
    quotas = np.array([50_000, 0, 3, 20_000, 1])
    offsets, shard_quotas = map(
        np.array,
        zip(
            *(compute_shard_quota(quotas, shards, shard, 5) for shard in range(shards)),
            strict=True,
        ),
    )
    assert (shard_quotas.sum(axis=0) == quotas).all() and (
        offsets == shard_quotas.cumsum(axis=0) - shard_quotas
    ).all()
    assert np.ptp(shard_quotas.sum(axis=1)) <= 1
    assert shard_quotas[:, 0] / shard_quotas.sum(axis=1) == pytest.approx(
        5 / 7, abs=0.06
    )


def test_sample_corpus_mix_matches_targets_and_shard_quotas(spark, sample, sample_sql):
    usage = queries.source_mix(spark, sample).collect()
    assert_valid_allocation(
        usage, collect_sorted(sample_sql.run("SELECT doc_id, text FROM documents"))
    )
    assert all(row.taken == sum(draw.words for draw in row.draws) for row in usage)

    sources = sorted(
        {row.source for row in usage}, key=lambda name: (name is None, name)
    )
    words_by_block = Counter()
    block_counts = np.zeros((4, len(sources)), np.int64)
    for row in usage:
        for draw in row.draws:
            words_by_block[
                draw.shard, sources.index(row.source), draw.block
            ] += draw.words
    for shard, source_index, _ in words_by_block:
        block_counts[shard, source_index] += 1
    assert sum(
        num_words != settings.MIX_CONFIG.block_words
        for num_words in words_by_block.values()
    ) <= len(sources)
    assert block_counts.tolist() == [
        compute_shard_quota(block_counts.sum(axis=0), 4, i, seed=0)[1].tolist()
        for i in range(4)
    ]


def test_single_document_source_is_truncated_to_target_word_count(spark):
    rows = [
        (1, " " + "\n ".join(map(str, range(30_000))), "en", "long"),
        (2, "a " * 30_000, "en", "b"),
    ]
    mixed_df = build_mixed_documents(
        documents(spark, rows), MixConfig({"long": 1, "b": 2})
    )
    assert collect_sorted(mixed_df.where("doc_id = 1"), "text") == [
        (" " + "\n ".join(map(str, range(20_000))),)
    ]


def test_edge_case_mix_is_independent_of_row_order_and_partitioning(spark, large_spark):
    rows = make_edge_case_rows() + [
        (100 + i, make_random_text(i, i), "en", "hot") for i in range(60)
    ]
    usage = collect_sorted(
        mix_sources(documents(spark, rows), settings.MIX_CONFIG).usage().drop("draws")
    )
    assert_valid_allocation(usage, rows)

    docs_df = with_colliding_columns(documents(large_spark, rows[::-1], partitions=1))
    mixed_table = build_mixed_documents(docs_df, settings.MIX_CONFIG).toArrow()
    assert mixed_table.column_names == docs_df.columns and set(
        mixed_table["shard"].to_pylist()
    ) == {"own shard"}
    assert Counter(mixed_table["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, *_, n in usage for _ in range(n)
    )


def test_shards_are_balanced_and_shuffled(spark):
    rows = [
        (i, make_random_text(i, 10), "en", "big" if i % 4 else "small")
        for i in range(2000)
    ]
    config = MixConfig({"big": 1, "small": 1}, share=0.5, shards=4, block_words=50)
    unweighted_row = (-1, make_random_text(0, 20_000), "en", "other")
    mixed_rows = build_mixed_documents(
        documents(spark, [*rows, unweighted_row]), config, "shard"
    ).collect()
    assert [row.shard for row in mixed_rows] == [i // 500 for i in range(2000)]
    assert Counter(row.source for row in mixed_rows) == {"big": 1000, "small": 1000}
    assert set(
        Counter(row.doc_id for row in mixed_rows if row.source == "small").values()
    ) == {2}
    assert 25 < sum(row.source == "big" for row in mixed_rows[:100]) < 75
