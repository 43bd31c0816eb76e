"""Tests for lookup correctness and data skipping in tables clustered by key."""

from __future__ import annotations

import random

import pytest

from chartloom.operators.frames import exprs
from chartloom.quality.tracing import trace
from chartloom.sources.buckets import BucketedTable
from chartloom.sources.database import Database
from tests.support import make_df, track_rows_read, collect_sorted

COLUMNS = {"key": "bigint", "value": "bigint"}


@pytest.mark.parametrize("shelves", [1, 3])
def test_upserts_deletes_reruns_and_compactions_match_reference_dict(
    spark, tmp_path, shelves
):
    table = BucketedTable(spark, str(tmp_path), COLUMNS, ["key"], shelves, most_runs=3)
    rng, snapshots = random.Random(4), [{}]
    for batch, size in enumerate([3000, 20, 0, 20, 20, 3000, 5]):
        upsert_keys, delete_keys = (
            rng.sample(range(3000 if size > 20 else 40), n) for n in (size, size // 2)
        )
        updates_df = make_df(
            spark, "key int, value int", [(key, batch) for key in upsert_keys]
        )
        if batch == 3:
            table.upsert(batch, spark.range(50).selectExpr("id AS key", "-1 AS value"))
        table.upsert(batch, updates_df, make_df(spark, "key int", zip(delete_keys)))
        retained_keys = snapshots[-1].keys() - delete_keys
        snapshots.append(
            {key: snapshots[-1][key] for key in retained_keys}
            | dict.fromkeys(upsert_keys, batch)
        )

    reopened = BucketedTable(spark, str(tmp_path), COLUMNS, ["key"])
    for before_batch, snapshot in enumerate(snapshots):
        assert collect_sorted(reopened.read(before_batch)) == sorted(snapshot.items())
    for keys in (range(0), range(40), range(300), range(2000)):
        lookup_keys_df = make_df(spark, "key int", [(None,), *zip(keys)])
        assert collect_sorted(reopened.read(5, lookup_keys_df)) == sorted(
            item for item in snapshots[5].items() if item[0] in keys
        )


def test_small_batch_reads_few_rows_and_compacts_only_small_runs_in_its_partition(
    spark, tmp_path
):
    table = BucketedTable(
        spark, str(tmp_path), COLUMNS, ["key"], shelves=8, most_runs=3
    )
    table.upsert(0, spark.range(200_000).selectExpr("id AS key", "0 AS value"))
    for batch in (1, 2):
        table.upsert(batch, make_df(spark, "key int, value int", [(7, batch)]))
    (compacted_dir,) = tmp_path.glob("log=merged/*/shelf=*")
    assert spark.read.parquet(str(compacted_dir)).count() == 1

    with track_rows_read(spark) as rows_read:
        result_df = table.read(3, only=make_df(spark, "key int", [(7,), (8,)]))
        assert collect_sorted(result_df) == [(7, 2), (8, 0)]
    assert rows_read() < 5000
    assert len({path.split("/")[-2] for path in result_df.inputFiles()}) <= 2


def test_growing_table_splits_partitions_without_rewriting_rows(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), COLUMNS, ["key"], shelf_bytes=100_000)
    table.upsert(0, make_df(spark, "key int, value int", [(-1, 0)]))
    table.upsert(1, spark.range(100_000).selectExpr("id AS key", "1 AS value"))
    table.upsert(2, make_df(spark, "key int, value int", [(7, 2)]))
    assert table.shelves(1) == 1 and table.shelves(2) == table.shelves(3) >= 8
    assert not list(tmp_path.glob("log=merged"))

    with track_rows_read(spark) as rows_read:
        result_df = table.read(3, only=make_df(spark, "key int", [(-1,), (7,), (8,)]))
        assert collect_sorted(result_df) == [(-1, 0), (7, 2), (8, 1)]
    assert rows_read() < 5000
    assert table.read(3).count() == 100_001


def test_directory_shared_by_split_partitions_does_not_restore_stale_rows(
    spark, tmp_path
):
    keys_df = spark.range(40).selectExpr(f"CAST(id AS {COLUMNS['key']}) AS key")
    bucket_ordered_keys = [
        key
        for (key,) in keys_df.orderBy(*exprs("pmod(xxhash64(key), 1048576)")).collect()
    ]
    (updated_key, deleted_key, *left_keys), right_keys = (
        bucket_ordered_keys[:10],
        bucket_ordered_keys[-10:],
    )
    initial_table = BucketedTable(
        spark, str(tmp_path), COLUMNS, ["key"], shelf_bytes=1200
    )
    initial_table.upsert(0, keys_df.selectExpr("key", "0 AS value"))
    assert initial_table.shelves(1) == 2

    table = BucketedTable(spark, str(tmp_path), COLUMNS, ["key"], most_runs=3)
    # The left partition compacts the shared directory first, then retains that run when the right one compacts.
    table._settled_runs = lambda partition, runs: int(runs[0].log == "merged")
    batches = [
        ([updated_key], []),
        (left_keys[:1], [deleted_key]),
        ([left_keys[1], right_keys[0]], []),
        (left_keys[2:], right_keys[1:]),
    ]
    expected = dict.fromkeys(range(40), 0)
    for batch, (upsert_keys, delete_keys) in enumerate(batches, start=1):
        updates_df = make_df(
            spark, "key int, value int", [(key, batch) for key in upsert_keys]
        )
        table.upsert(batch, updates_df, make_df(spark, "key int", zip(delete_keys)))
        expected = {
            key: expected[key] for key in expected.keys() - delete_keys
        } | dict.fromkeys(upsert_keys, batch)
        assert collect_sorted(table.read(batch + 1)) == sorted(expected.items())
    assert len(list(tmp_path.glob("log=merged/*/shelf=*"))) == 3
    lookup_keys_df = make_df(
        spark, "key int", zip([updated_key, deleted_key, right_keys[1]])
    )
    assert collect_sorted(table.read(3, only=lookup_keys_df)) == sorted(
        [(updated_key, 1), (right_keys[1], 0)]
    )


def test_trace_skips_provenance_pages_for_small_lookups_and_returns_all_rows_for_large_ones(
    spark, tmp_path
):
    keys_df = spark.range(200_000).selectExpr(
        "explode(array('person', 'note')) AS cdm_table", "id AS cdm_pk"
    )
    shuffled_df = keys_df.selectExpr(
        "*", "cdm_table || cdm_pk AS source_id"
    ).repartition(2, "source_id")
    provenance = Database(spark, tmp_path).write("etl_provenance", shuffled_df)
    keys = [(table, 39_000 * n) for table in ("note", "person") for n in range(5)]
    with track_rows_read(spark) as rows_read:
        small_trace_df = trace(
            make_df(spark, "cdm_table string, cdm_pk bigint", [*keys, ("note", -1)]),
            provenance,
        )
        assert collect_sorted(small_trace_df, "cdm_table", "cdm_pk", "source_id") == [
            (table, pk, f"{table}{pk}") for table, pk in keys
        ]
    assert rows_read() < 20_000
    large_trace_df = trace(keys_df.where("cdm_pk < 500"), provenance)
    assert large_trace_df.where("source_id = cdm_table || cdm_pk").count() == 1000
