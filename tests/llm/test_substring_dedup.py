"""Tests for substring deduplication and its count-min sketch against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from chartloom.llm import queries
from chartloom.llm.count_min import SketchShape, estimate_repeats
from chartloom.llm.substring_dedup import WindowConfig, remove_duplicate_passages
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    make_edge_case_rows,
    make_random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def brute_force(rows, width):
    """Yield (doc_id, removed word indices, remaining words joined by spaces) for each row."""
    ranked_docs = [
        (2**63 - 1 if row[0] is None else row[0], split_words(row[1])) for row in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - width + 1):
            min_rank_by_window.setdefault(" ".join(words[start : start + width]), rank)
    for row, (rank, words) in zip(rows, ranked_docs, strict=True):
        starts = range(len(words) - width + 1)
        duplicate_starts = (
            start
            for start in starts
            if min_rank_by_window[" ".join(words[start : start + width])] < rank
        )
        removed = {i for start in duplicate_starts for i in range(start, start + width)}
        yield row[0], tuple(sorted(removed)), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def outcomes(deduplicated):
    for row in deduplicated.to_pylist():
        removed = tuple(
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["stop"])
        )
        yield row["doc_id"], removed, " ".join(split_words(row["text"]))


def test_removes_duplicate_passages_from_all_but_earliest_document(large_spark):
    shared_words = split_words(make_random_text(1, 130))
    rows = make_edge_case_rows() + [
        (30, " ".join(shared_words)),
        (
            31,
            f"{make_random_text(2, 60)}\n"
            + "\t \r".join(shared_words[:50])
            + f"  {make_random_text(3, 5)}",
        ),
        (
            32,
            f"{make_random_text(9, 60)} {' '.join(shared_words[:49])} {make_random_text(10, 60)}",
        ),
        (33, " ".join([*shared_words[:64], "changed", *shared_words[65:]])),
        (34, " ".join(shared_words).upper()),
        (35, f"{make_random_text(11, 70)} {make_random_text(11, 70)}"),
        (36, make_random_text(12, 80)),
        (36, make_random_text(12, 80)),
        (36, " ".join(shared_words[10:90])),
        (None, " ".join(shared_words[5:70])),
        (None, make_random_text(13, 90)),
        (
            37,
            f"{make_random_text(14, 3)} {' '.join(split_words(make_random_text(4, 120_000))[-51:])}",
        ),
        *(
            (
                100 + i,
                f"{make_random_text(100 + i, i % 7)} {' '.join(shared_words[40:])}",
            )
            for i in range(300)
        ),
    ]
    colliding_columns = [
        *COLLIDING_COLUMNS,
        "spans",
        "own",
        "text_hash",
        "keys",
        "partition",
    ]
    docs_df = with_colliding_columns(
        documents(large_spark, rows).repartition(5), colliding_columns
    )
    deduplicated = remove_duplicate_passages(
        with_colliding_columns(docs_df, ["removed_spans"])
    ).toArrow()
    assert deduplicated.column_names == [*docs_df.columns, "removed_spans"]
    assert set(collect_sorted(deduplicated, "rank", "spans")) == {
        ("own rank", "own spans")
    }
    assert Counter(outcomes(deduplicated)) == Counter(brute_force(rows, 50))

    texts = dict(collect_sorted(deduplicated, "doc_id", "text"))
    assert [texts[doc_id] for doc_id in (1, 2, 3, 33)] == [
        None,
        "",
        " \t\r\n",
        "changed ",
    ]
    assert texts[31] == f"{make_random_text(2, 60)}\n{make_random_text(3, 5)}"


@pytest.mark.parametrize(
    "windows",
    [
        WindowConfig(6, 6, SketchShape(3, 2**12, keys_per_stripe=200)),
        WindowConfig(6, 4, SketchShape(2, 2**12, keys_per_stripe=200)),
        WindowConfig(6, 1, SketchShape(1, 1)),
        WindowConfig(1),
    ],
)
def test_result_is_independent_of_anchor_size_and_sketch_collisions(spark, windows):
    rng = random.Random(5)
    rows = [
        (rng.randrange(50), " ".join(rng.choices("abcd", k=length)))
        for length in range(60)
    ]
    deduplicated = remove_duplicate_passages(
        documents(spark, rows).repartition(4), windows
    ).toArrow()
    assert Counter(outcomes(deduplicated)) == Counter(brute_force(rows, windows.words))


def test_merged_sketch_flags_all_repeated_keys_with_few_false_positives(spark):
    key_lists = [[*range(100 * i, 100 * i + 99), -1 - i % 150] for i in range(200)]
    keys_df = spark.createDataFrame(
        pa.table({"no": range(200), "keys": key_lists})
    ).repartition(7)
    estimates = collect_sorted(
        estimate_repeats(keys_df, SketchShape(2, 2**15, keys_per_stripe=2**11))
    )
    flagged_keys = {
        key
        for i, flags in estimates
        for key, flag in zip(key_lists[i], flags, strict=True)
        if flag
    }
    assert set(range(-50, 0)) < flagged_keys
    assert len(flagged_keys) < 50 + 20_000 / 100


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, sample, sample_sql):
    rows = collect_sorted(sample_sql.run("SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            len(removed) + len(split_words(deduped_text)),
            len(removed),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, removed, deduped_text in brute_force(rows, 50)
    ]
    assert collect_sorted(queries.repeated_passages(spark, sample)) == expected
    assert any(num_removed for _, _, num_removed, _ in expected)
