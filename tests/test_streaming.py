"""Streaming results must match the batch SQL result despite out-of-order input and a crash between batches."""

from __future__ import annotations

import json
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartloom.schemas.cdm import CORE_EVENT_TABLES, DRUG
from chartloom.sources.database import Database
from chartloom.streaming import derived, landing
from tests.support import assert_same_rows, collect_sorted

NUM_PARTS = 3


def run_with_a_crash(job_type, spark, sample, folder: Path, streamed: list[str]):
    """Stream the tables in random splits, crash between the second batch's write and commit, then restart."""
    source = folder / "source"
    source.mkdir()
    for name in ("concept", "concept_relationship", "concept_ancestor"):
        shutil.copyfile(f"{sample}/{name}.parquet", source / f"{name}.parquet")

    def write_part(part: int) -> None:
        for name in streamed:
            rows = pq.read_table(f"{sample}/{name}.parquet")
            order = random.Random(name).sample(range(rows.num_rows), rows.num_rows)
            (source / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                rows.take(order[part::NUM_PARTS]),
                source / f"{name}.parquet" / f"{part}.parquet",
            )

    class CrashingJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError

    write_part(0)
    write_part(1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        CrashingJob(Database(spark, source), folder / "state").catch_up(
            files_per_batch=1
        )
    write_part(2)
    job = job_type(Database(spark, source), folder / "state")
    job.catch_up(files_per_batch=1)
    return job


JOBS = {
    "stream_ingest_resources": (landing.ResourceIngestionJob, ["export_lines"]),
    "stream_upsert_resources": (landing.LatestResourceJob, ["export_lines"]),
    "stream_link_late_patients": (landing.PendingFactJob, ["export_lines"]),
    "stream_unmapped_rates": (landing.UnmappedRateJob, ["export_lines"]),
    "stream_observation_periods": (
        derived.ObservationPeriodJob,
        [table.name for table in CORE_EVENT_TABLES],
    ),
    "stream_drug_eras": (derived.DrugEraJob, [DRUG.name]),
}


@pytest.fixture(scope="module")
def finished(spark, sample, tmp_path_factory):
    """Run all jobs concurrently and return a function that looks up a completed job by name."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        futures = {
            name: pool.submit(
                run_with_a_crash,
                job_type,
                spark,
                sample,
                tmp_path_factory.mktemp(name),
                tables,
            )
            for name, (job_type, tables) in JOBS.items()
        }
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def lines(sample_sql):
    return collect_sorted(
        sample_sql.run("SELECT file_path, line_no, line_text FROM export_lines")
    )


def test_ingest_writes_each_line_exactly_once(finished, lines):
    job = finished("stream_ingest_resources")
    assert job.staged.batches() == [0, 1, 2]
    staged = collect_sorted(job.staged.read(), "file_path", "line_no", "json")
    quarantined = collect_sorted(
        job.quarantine.read(), "file_path", "line_no", "line_text"
    )
    assert sorted(staged + quarantined) == [line for line in lines if line[2].strip()]
    assert all(isinstance(json.loads(text), dict) for *_, text in staged)


def test_upserted_resources_keep_json_of_their_source_line(finished, lines):
    current = finished("stream_upsert_resources").current.read()
    assert set(collect_sorted(current, "file_path", "line_no", "json")) <= set(lines)


def test_some_pending_facts_are_resolved_and_others_remain_pending(finished):
    job = finished("stream_link_late_patients")
    assert job.held.history().count() > job.held.read().count() > 0


def test_exposures_with_end_before_start_are_quarantined(finished, sample_sql):
    invalid_exposures = sample_sql.run(
        f"SELECT {DRUG.id} FROM {DRUG.name} WHERE {DRUG.end} < {DRUG.start}"
    )
    assert_same_rows(
        finished("stream_drug_eras").quarantine.read().select(DRUG.id),
        invalid_exposures,
    )
