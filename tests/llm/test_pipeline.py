"""Tests for each corpus pipeline stage and for running the jobs on empty input."""

from __future__ import annotations

from collections import Counter
from functools import partial

import corpus_pipeline
from chartloom.llm import queries
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_colliding_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (100 + i, make_random_text(100 + i, 300), "en", f"source {i % 3}")
        for i in range(30)
    ]
    duplicate_rows = [
        (200, f" {clean_rows[0][1]}", "en", "b"),
        (201, clean_rows[1][1].replace("a", "A"), "en", "b"),
    ]
    edge_case_rows = [
        (doc_id, text, lang and "en", source)
        for doc_id, text, lang, source in make_edge_case_rows()
    ]
    docs_df = with_colliding_columns(
        documents(spark, edge_case_rows + clean_rows + duplicate_rows)
    )

    columns, results = docs_df.columns, []
    for name, run_stage in corpus_pipeline.STAGES:
        docs_df = materialize(run_stage(spark, docs_df, ""), name)
        results.append(docs_df.toArrow())
    assert all(result.column_names == columns for result in results[:-1])

    lang_filtered, exact_deduped, near_deduped, mixed = (
        Counter(result["doc_id"].to_pylist()) for result in results[:-1]
    )
    assert Counter(
        row[0] for row in edge_case_rows + clean_rows + duplicate_rows
    ) - lang_filtered == Counter([1, 2, 3])
    assert lang_filtered - exact_deduped == Counter([5, 7, 100])
    assert exact_deduped - near_deduped == Counter([201])
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 3
    assert (
        Counter(
            chunk["doc_id"] for chunk in results[-1].to_pylist() if chunk["start"] == 0
        )
        == mixed
    )


def test_jobs_return_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    jobs = [
        corpus_pipeline.run,
        queries.exact_duplicates,
        queries.document_languages,
        queries.source_mix,
        queries.packed_pieces,
        queries.near_duplicates,
        queries.secret_spans,
        queries.token_counts,
        queries.balanced_shards,
    ]

    def collect_rows(job):
        return job(spark, str(tmp_path)).collect()

    assert run_concurrently(spark, (partial(collect_rows, job) for job in jobs)) == [
        []
    ] * len(jobs)
