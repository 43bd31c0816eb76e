"""Tests for phrase mining against a brute-force reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from chartloom.llm import queries
from chartloom.llm.collocations import (
    MiningConfig,
    find_frequent_phrases,
    score_collocations,
    get_top_collocations,
)
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.support import make_df, collect_sorted

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "words",
    "score",
)


def runs(words, max_length):
    return (
        tuple(words[i : i + n])
        for n in range(1, max_length + 1)
        for i in range(len(words) - n + 1)
    )


def brute_force(rows, min_support, k, absorb_percent=100):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for clause in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            counts_by_lang["und" if lang is None else lang].update(
                runs(re.findall("[^ \t]+", clause), 5)
            )

    for lang, counts in sorted(counts_by_lang.items()):
        num_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_support
        }
        subphrase_pairs = (
            (sub, longer)
            for longer in candidates
            for sub in runs(longer, len(longer) - 1)
        )
        subsumed = {
            sub
            for sub, longer in subphrase_pairs
            if 100 * counts[longer] >= absorb_percent * counts[sub]
        }
        scored = []
        for phrase in candidates - subsumed:
            splits = [
                (i, counts[phrase[:i]], counts[phrase[i:]])
                for i in range(1, len(phrase))
            ]
            score, _, *split_counts = min(
                (1000 * counts[phrase] * num_words // (a * b), i, a, b)
                for i, a, b in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], *split_counts, num_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:k], start=1))


def make_random_documents(num_documents):
    rng = random.Random(3)
    tokens = [
        "New York City",
        "new york",
        "ÉTÉ",
        "été",
        "la la la",
        "\U0001f642",
        "～",
        "a\xa0b",
    ]
    tokens += "bcd.!\r\t"
    langs = ["en", "en", "fr", None, "und"]
    return [
        (100 + i, " ".join(rng.choices(tokens, k=rng.randrange(40))), rng.choice(langs))
        for i in range(num_documents)
    ]


@pytest.mark.parametrize(
    ("shard_stubs", "absorb_percent", "k"), [(400_000, 100, 10_000), (1500, 60, 25)]
)
def test_phrases_scores_and_ranks_match_brute_force(
    large_spark, shard_stubs, absorb_percent, k
):
    rows = make_edge_case_rows() + make_random_documents(900)
    docs_df = with_colliding_columns(
        documents(large_spark, rows).repartition(6),
        [*COLLIDING_COLUMNS, "phrase", "band", "stubs"],
    )
    scored_df = score_collocations(
        find_frequent_phrases(docs_df, MiningConfig(12, 5, shard_stubs)), absorb_percent
    )
    assert collect_sorted(get_top_collocations(scored_df, k), *COLUMNS) == list(
        brute_force(rows, 12, k, absorb_percent)
    )


def test_hot_bigram_in_skewed_band_is_counted_exactly(spark):
    rows = make_random_documents(40) + [
        (i, f"of the {i % 9}. of the; " * 20, "en") for i in range(100)
    ]
    frequent_df = find_frequent_phrases(
        documents(spark, rows).repartition(6), MiningConfig(5, 5, shard_stubs=100)
    )
    assert collect_sorted(
        get_top_collocations(score_collocations(frequent_df), 999), *COLUMNS
    ) == list(brute_force(rows, 5, 999))


def test_phrase_rare_in_every_shard_requires_scaled_local_support(spark):
    class UnscaledSupportConfig(MiningConfig):
        def local_support(self, shard_stubs, band_stubs):
            return self.support

    docs_df = documents(
        spark, [(i, f"thinly spread. word{i} more", "en") for i in range(64)]
    ).repartition(8)
    assert ("en", "thinly spread", 64) in collect_sorted(
        find_frequent_phrases(docs_df, MiningConfig(64, shard_stubs=16))
    )
    assert ("en", "thinly spread", 64) not in collect_sorted(
        find_frequent_phrases(docs_df, UnscaledSupportConfig(64, shard_stubs=16))
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    num_words = 10**15 + 7
    phrase_count = 10**12 + 1
    left_count = 3 * 10**12 + 1
    right_count = 7 * 10**12 + 3
    rows = [
        ("en", None, num_words),
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    scored_df = score_collocations(
        make_df(spark, "lang string, phrase string, count bigint", rows)
    )
    assert collect_sorted(scored_df, "score") == [
        (1000 * phrase_count * num_words // (left_count * right_count),)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " . ", "en"), (3, "one", "fr")]]
)
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert (
        score_collocations(
            find_frequent_phrases(documents(spark, rows), MiningConfig(1))
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, sample, sample_sql):
    rows = collect_sorted(sample_sql.run("SELECT doc_id, text, lang FROM documents"))
    assert collect_sorted(queries.phrase_collocations(spark, sample)) == list(
        brute_force(rows, 100, 2000)
    )
