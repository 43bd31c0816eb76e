"""Updates keep shuffle volume to a minimum, even when large tables cannot be broadcast."""

from __future__ import annotations

from chartloom.conversion.versions import (
    RESOURCE_KEY,
    mark_current,
    key_may_match_types,
    with_resource_keys,
)
from chartloom.operators import sizes
from chartloom.operators.joins import lookup
from chartloom.runtime.scratch import materialize
from chartloom.sources.database import empty_table
from chartloom.sources.deliveries import Deliveries
from tests.support import make_df, stage_total, collect_sorted
from tests.test_physical_plans import explain_plan

# 512 characters of padding that compress poorly with any codec.
PADDING_SQL = " || ".join(f"sha2(id || '{salt}', 512)" for salt in "abcd")


def test_mark_current_shuffles_only_resources_with_multiple_versions(large_spark):
    def make_versions(path: str, ids: range, year: int):
        return large_spark.range(ids.start, ids.stop).selectExpr(
            f"'Patient/' || id AS {RESOURCE_KEY}",
            f"'{path}' AS file_path",
            "id AS pos",
            f"'{year}-01-01T00:00:00Z' AS updated_text",
            f"{PADDING_SQL} AS content",
        )

    incoming = materialize(
        make_versions("b", range(10_000), 2021).union(
            make_versions("c", range(2), 2021)
        ),
        "delivered",
    )
    existing = make_versions("a", range(5, 6), 2022).union(
        make_versions("a", range(6, 7), 2020)
    )
    with stage_total(large_spark, "shuffleWriteBytes") as get_shuffle_bytes:
        marked = materialize(mark_current(incoming, existing), "marked")
    assert collect_sorted(marked.where("NOT is_current"), "file_path", "pos") == [
        ("b", 0),
        ("b", 1),
        ("b", 5),
    ]
    assert collect_sorted(marked, *incoming.columns) == collect_sorted(incoming)
    assert get_shuffle_bytes() < 10_000 * 50


def test_filtering_by_many_file_paths_does_not_shuffle_lines(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    paths = materialize(
        session.range(1, 5000).selectExpr("md5(string(id)) AS file_path"), "paths"
    )
    lines = session.range(10_000).selectExpr(
        "md5(string(id % 4)) AS file_path", f"{PADDING_SQL} AS line_text"
    )
    deliveries = Deliveries(
        materialize(lines, "lines"), empty_table(session, "json_files")
    )
    with stage_total(session, "shuffleWriteBytes") as get_shuffle_bytes:
        filtered_lines = materialize(deliveries.only(paths).lines, "chosen")
    assert collect_sorted(filtered_lines) == collect_sorted(
        lines.where("file_path <> md5('0')")
    )
    assert get_shuffle_bytes() < 10_000 * 150


def test_lookup_uses_sort_merge_join_only_when_table_exceeds_hash_limit(
    large_spark, monkeypatch
):
    df = large_spark.range(900).selectExpr(
        "if(id % 5 = 0, NULL, string(id % 90)) AS key", "id"
    )
    lookup_df = large_spark.range(60).selectExpr("string(id) AS key", "id AS value")
    for max_bytes, join_strategy in [
        (2**20, "ShuffledHashJoin"),
        (100, "SortMergeJoin"),
    ]:
        monkeypatch.setattr(sizes, "_MOST_HASHED_BYTES", max_bytes)
        joined = lookup(df, lookup_df, ["key"], prefer_hash=True)
        assert join_strategy in explain_plan(joined)
        assert collect_sorted(joined) == collect_sorted(
            df.join(lookup_df, "key", "left")
        )


def test_key_of_resource_without_id_may_match_any_type(spark):
    rows = [
        ("Encounter", "a/#", "x/y", 1),
        ("Encounter", None, "x/y", 2),
        ("Device", "#", "x/y", 3),
    ]
    schema = "resource_type string, resource_id string, file_path string, pos bigint"
    keyed = with_resource_keys(make_df(spark, schema, rows))
    assert collect_sorted(keyed.where(key_may_match_types(["Encounter"])), "pos") == [
        (1,),
        (2,),
    ]
