"""Tests for exact deduplication against brute-force and SQL reference implementations."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from chartloom.llm import queries, settings
from chartloom.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from tests.llm.corpus import documents, make_edge_case_rows, with_colliding_columns
from tests.support import assert_same_rows, collect_sorted


def brute_force(rows):
    def normalize_text(row):
        return re.sub("[\x20\x09-\x0d]", "", row[1] or "")

    dedup_keys = [normalize_text(row) for row in rows]
    for row, key in zip(rows, dedup_keys, strict=True):
        group = [
            other
            for other, other_key in zip(rows, dedup_keys, strict=True)
            if other_key == key
        ]
        canonical = min(
            group, key=lambda other: (-len(other[1] or ""), other[0] is None, other[0])
        )
        yield row[0], canonical[0], len(group), row[0] == canonical[0], hashlib.sha256(
            key.encode()
        ).hexdigest()


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_groups_by_byte_equality_despite_hash_collisions(spark, hash_bytes):
    whitespace_rows = [
        (20, "a b"),
        (21, "a\x0b\x0c b"),
        (22, "a b"),
        (23, "A b"),
        (24, " a b "),
    ]
    rows = (
        make_edge_case_rows()
        + whitespace_rows
        + [(100 + i, f"text {i % 300}") for i in range(400)]
    )
    docs_df = with_colliding_columns(documents(spark, rows))
    result_df = find_duplicates(
        docs_df, settings.normalized_text(), settings.longest_text_first(), hash_bytes
    )
    assert Counter(collect_sorted(result_df)) == Counter(brute_force(rows))


def test_dedup_keeps_one_row_with_smallest_id_and_preserves_columns(large_spark):
    hot_key_rows = [(100 + i, "the same again") for i in range(500)]
    docs_df = with_colliding_columns(
        documents(large_spark, make_edge_case_rows() + hot_key_rows)
    )
    deduped_table = drop_exact_duplicates(docs_df).toArrow()
    assert deduped_table.column_names == docs_df.columns
    assert collect_sorted(deduped_table, "doc_id", "kept") == [
        (doc_id, "own kept") for doc_id in (None, -9, 1, 3, 4, 5, 6, 100)
    ]


def test_dedup_preserves_distinct_texts_that_share_an_id(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(1, "x"), (2, "x"), (2, "only here")])
    )
    assert {text for text, in collect_sorted(deduped_df, "text")} == {"x", "only here"}


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "x", "fr", "b"), (1, "x", "en", "z"), (1, "x", "en", "c")]
    for input_rows in (rows, rows[::-1]):
        assert collect_sorted(drop_exact_duplicates(documents(spark, input_rows))) == [
            (1, "x", "en", "c")
        ]


def test_query_matches_reference_sql(spark, sample, sample_sql):
    assert_same_rows(
        queries.exact_duplicates(spark, sample), sample_sql.expected("exact_duplicates")
    )
