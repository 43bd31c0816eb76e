"""Test the generic operators against brute-force results on data with a hot key, duplicates and reversed intervals."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque
from itertools import combinations
from pathlib import Path

import pytest

from chartloom.operators.frames import repeat_rows
from chartloom.operators.graphs import nearest_targets, shortest_paths
from chartloom.operators.intervals import (
    collapse_intervals,
    count_events_in_window,
    count_overlapping_pairs,
    join_earliest_covering_interval,
)
from chartloom.operators.joins import among, lookup, prefilter_by_keys, split_by_keys
from chartloom.operators.numbering import number_rows
from chartloom.runtime.scratch import new_scratch_path, scratch_scope, materialize
from chartloom.sources.batches import UpsertTable
from tests.support import day, make_df, collect_sorted


def random_intervals(seed: int, count: int = 600) -> list[tuple[int, int, int]]:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        key = rng.choice([0, rng.randrange(40), rng.randrange(40)])
        start = rng.randrange(0, 4000, 10)
        length = rng.choice(
            [0, 0, 9, 10, 29, 40, -1, -30, -31, -200, 1500 if key else 20]
        )
        rows += [(key, start, start + length)] * rng.choice([1, 1, 1, 3])
    return rows


def create_interval_df(spark, rows):
    date_rows = [(key, day(start), day(end)) for key, start, end in rows]
    return make_df(spark, "key int, start_date date, end_date date", date_rows)


def create_day_df(spark, rows):
    return make_df(
        spark, "key int, day date", [(key, day(offset)) for key, offset in rows]
    )


def merge_intervals_reference(rows, gap):
    merged, max_end = [], {}
    for key, start, end in sorted(rows):
        if key not in max_end or start > max_end[key] + gap:
            merged.append([key, start, end, 0, 0])
        merged[-1][2:] = [
            max(merged[-1][2], end),
            merged[-1][3] + 1,
            merged[-1][4] + end - start + 1,
        ]
        max_end[key] = max(max_end.get(key, end), end)
    return sorted(
        (key, day(start), day(end), *counts) for key, start, end, *counts in merged
    )


@pytest.mark.parametrize("gap", [0, 30])
def test_collapse_intervals_matches_sequential_merge(spark, gap):
    rows = random_intervals(gap)
    collapsed_df = collapse_intervals(create_interval_df(spark, rows), ["key"], gap)
    assert collect_sorted(collapsed_df) == merge_intervals_reference(rows, gap)


def test_collapse_intervals_merges_at_exact_gap_and_merges_nested_intervals(spark):
    rows = [
        (1, 0, 0),
        (1, 30, 30),
        (2, 0, 0),
        (2, 31, 31),
        (3, 0, 365),
        (3, 10, 11),
        (3, 300, 301),
    ]
    collapsed_df = collapse_intervals(create_interval_df(spark, rows), ["key"], 30)
    assert collect_sorted(collapsed_df, "key", "end_date", "events") == [
        (1, day(30), 2),
        (2, day(0), 1),
        (2, day(31), 1),
        (3, day(365), 3),
    ]


def test_collapsing_partial_results_matches_single_pass(spark):
    rows = [row for row in random_intervals(1) if row[1] <= row[2]]
    first, second = (
        collapse_intervals(create_interval_df(spark, rows[n::2]), ["key"], 30)
        for n in (0, 1)
    )
    assert collect_sorted(
        collapse_intervals(first.union(second), ["key"], 30)
    ) == merge_intervals_reference(rows, 30)


def test_join_earliest_covering_interval_returns_min_end_date(spark):
    sentinel_intervals = [
        (0, -78_000, -77_000),
        (1, -78_000, 5),
        (2, 5, 2_900_000),
        (2, 31_000, 32_000),
    ]
    intervals = sentinel_intervals + random_intervals(2)
    points = {
        (key, bound + offset)
        for key, *bounds in intervals[:150]
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    ends_by_point = {
        point: [e for k, s, e in intervals if k == point[0] and s <= point[1] <= e]
        for point in points
    }
    joined_df = join_earliest_covering_interval(
        create_day_df(spark, points),
        "day",
        create_interval_df(spark, intervals),
        ["key"],
    )
    assert collect_sorted(joined_df) == sorted(
        (key, day(d), day(min(ends)))
        for (key, d), ends in ends_by_point.items()
        if ends
    )


def test_count_overlapping_pairs_matches_pairwise_comparison(spark):
    rows = random_intervals(3)
    expected_count = sum(
        a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2] for a, b in combinations(rows, 2)
    )
    with_null_end_df = create_interval_df(spark, [*rows, (0, 5, None)])
    assert collect_sorted(count_overlapping_pairs(with_null_end_df, ["key"])) == [
        (expected_count,)
    ]


@pytest.mark.parametrize(("first", "last"), [(-180, 0), (1, 30), (None, -10)])
def test_count_events_in_window_includes_both_bounds(spark, first, last):
    points, events = ([row[:2] for row in random_intervals(seed)] for seed in (4, 5))
    low = float("-inf") if first is None else first
    expected = {
        (key, day(d), sum(k == key and low <= e - d <= last for k, e in events))
        for key, d in points
    }
    counts_df = count_events_in_window(
        create_day_df(spark, points), create_day_df(spark, events), ["key"], first, last
    )
    assert collect_sorted(counts_df) == sorted(expected)


def test_number_rows_is_gapless_per_group_across_range_partitions(large_spark):
    rows = [
        (
            random.Random(n).choice("aaabc"),
            random.Random(-n).choice(["Z", "a", "é", "𝒳"]),
            n,
        )
        for n in range(900)
    ]
    unsorted_df = make_df(
        large_spark, "part string, file string, pos int", rows
    ).repartition(5)
    numbered_df = number_rows(
        unsorted_df, "id", ["file", "pos"], within="part", after={"b": 1000}
    )
    counters, expected = Counter(b=1000), []
    for row in sorted(rows):
        counters[row[0]] += 1
        expected.append((*row, counters[row[0]]))
    assert collect_sorted(numbered_df, "part", "file", "pos", "id") == expected
    assert len(numbered_df.inputFiles()) == 8


def test_number_rows_handles_empty_input(spark):
    assert (
        collect_sorted(
            number_rows(
                make_df(spark, "part string, pos int", []), "id", ["pos"], within="part"
            )
        )
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(large_spark, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 <> 0 THEN id % 90 END AS key"
    skewed_df = large_spark.range(0, 900, 1, 8).selectExpr(key_expr, "id")
    lookup_df = large_spark.range(100).selectExpr(
        "if(id = 99, NULL, id % 60) AS key", "id AS value"
    )
    assert collect_sorted(lookup(skewed_df, lookup_df, ["key"], how)) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_identical_hot_key_rows_across_tasks(large_spark, hot_key):
    skewed_df = large_spark.range(0, 9000, 1, 16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined_df = lookup(
        skewed_df,
        large_spark.range(9000).selectExpr("id AS key", "id AS value"),
        ["key"],
    )
    hot_key_df = joined_df.selectExpr("*", "spark_partition_id() AS task").where(
        f"key <=> {hot_key}"
    )
    rows_per_task = Counter(
        task for task, _ in collect_sorted(hot_key_df, "task", "value")
    )
    assert len(rows_per_task) >= 4
    assert max(rows_per_task.values()) < 1500


def test_lookup_distributes_hot_key_concentrated_in_few_partitions(large_spark):
    skewed_df = large_spark.range(0, 9000, 1, 9).selectExpr(
        "if(id < 3000, 7, id) AS key"
    )
    joined_df = lookup(
        skewed_df,
        large_spark.range(9000).selectExpr("id AS key", "id AS value"),
        ["key"],
    )
    hot_key_df = joined_df.selectExpr("*", "spark_partition_id() AS task").where(
        "key = 7"
    )
    rows_per_task = Counter(
        task for task, _ in collect_sorted(hot_key_df, "task", "value")
    )
    assert rows_per_task.total() == 3000 and max(rows_per_task.values()) < 3000


def test_prefilter_applies_only_when_no_shuffle_is_needed(spark, large_spark):
    assert [
        prefilter_by_keys(s.range(10), s.range(3), ["id"]).count()
        for s in (spark, large_spark)
    ] == [3, 10]


def test_key_filter_prunes_rows_at_scan_without_broadcast(large_spark):
    df = large_spark.range(50_000).selectExpr("id AS word", "'own' AS bits")
    keys_df = make_df(large_spark, "word int", [(7,), (7,), (49_999,), (-1,), (None,)])
    candidates_df, unmatched_df = split_by_keys(df, keys_df, ["word"])
    assert (candidates_df.count(), unmatched_df.count()) == (2, 49_998)
    assert collect_sorted(among(df, keys_df, ["word"])) == [(7, "own"), (49_999, "own")]


def test_repeat_rows_numbers_copies_across_chunks(spark):
    repeated_df = repeat_rows(
        make_df(spark, "key int, n bigint", [(1, 1), (2, 250_001)]),
        "n",
        spread_by=["key"],
    )
    counts_df = repeated_df.distinct().groupBy("key").agg({"copy": "max", "n": "count"})
    assert collect_sorted(counts_df) == [(1, 1, 1), (2, 250_001, 250_001)]


@pytest.fixture(scope="module")
def graph():
    """Return the edges of a directed graph and its BFS shortest-path distances.

    The graph has a 20-edge chain, a cycle with an outgoing edge, a closed cycle, a self-loop,
    a duplicate edge and random branches.
    """
    rng = random.Random(6)
    edges = [(n, n + 1) for n in range(100, 120)] + [
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 4),
        (3, 4),
        (5, 6),
        (6, 5),
        (7, 7),
    ]
    edges += [(rng.randrange(10, 60), rng.randrange(10, 60)) for _ in range(70)]
    adjacency, distances = defaultdict(list), {}
    for source, target in edges:
        adjacency[source].append(target)
    for source in list(adjacency):
        seen, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for target in adjacency[node]:
                if target not in seen:
                    seen[target] = distances[source, target] = seen[node] + 1
                    queue.append(target)
    return [*edges, (8, None)], distances


def test_shortest_paths_matches_breadth_first_search(spark, graph):
    edges, distances = graph
    paths_df = shortest_paths(make_df(spark, "source bigint, target bigint", edges))
    assert collect_sorted(paths_df) == sorted(
        (*pair, hops) for pair, hops in distances.items()
    )


def test_nearest_targets_picks_fewest_hops_then_lowest_id(spark, graph):
    edges, distances = graph
    targets, nearest = {4, 12, 25, 33, 47, 120}, {}
    for (source, target), hops in distances.items():
        if target in targets and source not in targets:
            nearest[source] = min(nearest.get(source, (hops, target)), (hops, target))
    actual_df = nearest_targets(
        make_df(spark, "source bigint, target bigint", edges),
        make_df(spark, "node bigint", zip(targets)),
    )
    assert collect_sorted(actual_df) == sorted(
        (node, target, hops) for node, (hops, target) in nearest.items()
    )


def test_upsert_replaces_all_rows_for_key_across_snapshots_and_reruns(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        {"key": "int", "value": "string"},
        ["key"],
        snapshot_every=2,
    )

    def make_batch(*pairs):
        return make_df(spark, "key int, value string", pairs)

    table.upsert(0, make_batch((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(1, make_batch((1, "lost in a rerun")))
    table.upsert(1, make_batch((1, "e")), cleared=make_batch((2, "c")))
    table.upsert(2, make_batch((3, "f")), cleared=make_batch((3, "d")))
    (tmp_path / "changes" / "batch_id=3").mkdir()

    assert collect_sorted(table.read()) == [(1, "e"), (3, "f")]
    assert collect_sorted(table.read(before=1, only=make_batch((1, "")))) == [
        (1, "a"),
        (1, "b"),
    ]
    assert table.changes.batches() == [0, 1, 2]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "any").startswith(checkpoint_dir)
    unscoped_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3), "brief").inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
