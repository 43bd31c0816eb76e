"""Upsert tables bucketed by key, so that a small batch reads and rewrites only a small part of the table.

The first key column is hashed to one of 2**20 buckets. Each contiguous bucket range forms a shard, stored as a
`shelf` partition with files sorted by bucket. A lookup reads only the shards that hold its keys, and uses
Parquet page statistics to skip data within them.

As a table grows, each shard is split in two. Splitting is a metadata-only operation: both halves keep reading
the shared files until each has compacted its own part of them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.literals import to_ddl
from chartloom.operators.frames import (
    conform_to_schema,
    literal_table,
    union_all,
    with_exprs,
)
from chartloom.operators.joins import among
from chartloom.operators.skipping import (
    MAX_EQUALITY_PREDICATES,
    equals_any_sql,
    collect_distinct_if_small,
)
from chartloom.runtime.filesystem import (
    Location,
    optimize_for_lookups,
    create_overwrite_writer,
)

_NUM_BUCKETS = 2**20
# Number of tasks that write a large shard, each covering a range of its buckets.
_WRITERS_PER_SHARD = 8
_MAX_SCANS = 32


class _Segment(NamedTuple):
    """The rows that one batch wrote to one shard: its own `changes`, or several batches compacted (`merged`).

    `size` is the approximate size in bytes. `halvings` counts the shard splits since the segment was written;
    after a split, its folder also holds rows of neighbouring shards.
    """

    log: str
    batch_id: int
    size: float = 0
    halvings: int = 0


# The segments of each shard, oldest first.
_ShardLayout = list[list[_Segment]]


def _split_shards(layout: _ShardLayout) -> _ShardLayout:
    child_shards = (segments for segments in layout for _ in range(2))
    return [
        [seg._replace(size=seg.size / 2, halvings=seg.halvings + 1) for seg in segments]
        for segments in child_shards
    ]


def _find_shards_in_shared_folders(layout: _ShardLayout) -> set[int]:
    """Return the shards with current or superseded rows in a pre-split folder that is still referenced."""
    folders = {
        (shard >> seg.halvings, seg.halvings)
        for shard, segments in enumerate(layout)
        for seg in segments
    }
    return {
        shard
        for parent, splits in folders
        if splits
        for shard in range(parent << splits, (parent + 1) << splits)
    }


def _shard_id_expr(shelves: int) -> str:
    return f"int(bucket * {shelves}L div {_NUM_BUCKETS})"


class BucketedTable:
    """A hash-bucketed table in which each batch replaces all rows for the keys it writes.

    Batch IDs must be consecutive from 0. Each batch ends by recording the segments of every shard, so a retry
    starts from the same state. A shard that reaches `most_runs` segments has its small segments compacted;
    other shards are not touched. The table starts with `shelves` shards, which are all split whenever their
    average size exceeds `shelf_bytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        shelves: int = 1,
        most_runs: int = 16,
        shelf_bytes: int = 2**29,
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.keys = list(keys)
        self._first_shelves = shelves
        self._most_runs = most_runs
        self._shelf_bytes = shelf_bytes
        self._stored = {**columns, "is_removed": "boolean"}
        self._bucket = f"int(pmod(xxhash64(CAST({keys[0]} AS {columns[keys[0]]})), {_NUM_BUCKETS})) AS bucket"

    def _folder(self, segment: _Segment) -> str:
        return f"{self.path}/log={segment.log}/batch_id={segment.batch_id}"

    def _layout_file(self, batch_id: int) -> Location:
        return Location(
            self.spark, f"{self._folder(_Segment('changes', batch_id))}/_layout"
        )

    def _layout(self, before: int) -> _ShardLayout:
        if not before:
            return [[] for _ in range(self._first_shelves)]
        return [
            [_Segment(*seg) for seg in segments]
            for segments in json.loads(self._layout_file(before - 1).read())
        ]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        columns = {
            **self._stored,
            "bucket": "int",
            "log": "string",
            "batch_id": "bigint",
            "shelf": "int",
        }
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        folders = list(folders)
        return (
            reader.parquet(*folders)
            if folders
            else literal_table(self.spark, [], columns)
        )

    def _scan_runs(self, segments: Mapping[int, Sequence[_Segment]]) -> DataFrame:
        folders = {
            f"{self._folder(seg)}/shelf={shard >> seg.halvings}"
            for shard in segments
            for seg in segments[shard]
        }
        return self._scan(sorted(folders))

    def _write(
        self, segment: _Segment, df: DataFrame, shelves: int
    ) -> dict[int, _Segment]:
        """Write `df` and return the new segment for each shard that received rows."""
        shard_expr, writer_expr = map(
            _shard_id_expr, (shelves, shelves * _WRITERS_PER_SHARD)
        )
        bucketed_df = conform_to_schema(df, self._stored).selectExpr(
            "*", self._bucket, f"{shard_expr} AS shelf"
        )
        rebalanced_df = (
            bucketed_df.selectExpr("*", f"{writer_expr} AS share")
            .hint("rebalance", "share")
            .drop("share")
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            "shelf", "bucket", *self.keys[:-1]
        )
        optimize_for_lookups(create_overwrite_writer(sorted_df, ["shelf"])).parquet(
            self._folder(segment)
        )
        folder = Location(self.spark, self._folder(segment))
        written_shards = [
            int(name.removeprefix("shelf="))
            for name in folder.children()
            if name.startswith("shelf=")
        ]
        return dict.fromkeys(
            written_shards,
            segment._replace(size=folder.size() / max(len(written_shards), 1)),
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        is_latest_expr = f"batch_id = max(batch_id) OVER (PARTITION BY {', '.join(self.keys)}) AS is_latest"
        return df.selectExpr("*", is_latest_expr).where("is_latest")

    def _settled_runs(self, shard: int, segments: Sequence[_Segment]) -> int:
        """Count the oldest segments that compaction skips because each is larger than all later ones combined."""
        folders = (
            Location(self.spark, f"{self._folder(seg)}/shelf={shard >> seg.halvings}")
            for seg in segments
        )
        sizes = [
            folder.size() >> seg.halvings
            for folder, seg in zip(folders, segments, strict=True)
        ]
        return next(
            (i for i in range(len(segments) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(segments) - 2,
        )

    def _merge_crowded(self, batch_id: int, layout: _ShardLayout) -> None:
        shards_to_compact = [
            shard
            for shard, segments in enumerate(layout)
            if len(segments) >= self._most_runs
        ]
        if not shards_to_compact:
            return
        retained_counts = {
            shard: self._settled_runs(shard, layout[shard])
            for shard in shards_to_compact
        }
        segments_to_compact = {
            shard: layout[shard][n:] for shard, n in retained_counts.items()
        }
        for shard, n in retained_counts.items():
            del layout[shard][n:]

        # A tombstone must be retained as long as any older row is still readable.
        shared_shards = _find_shards_in_shared_folders(layout)
        plan = [
            (shard, segments[0].batch_id, bool(layout[shard]) or shard in shared_shards)
            for shard, segments in segments_to_compact.items()
        ]
        plan_df = literal_table(
            self.spark, plan, {"shelf": "int", "since": "long", "has_older": "boolean"}
        )
        scanned_df = with_exprs(
            self._scan_runs(segments_to_compact), shelf=_shard_id_expr(len(layout))
        )
        # A shared folder also contains rows of other shards, and rows superseded by a retained segment.
        filtered_df = scanned_df.join(plan_df.hint("broadcast"), "shelf").where(
            "batch_id >= since"
        )
        compacted_df = self._latest(filtered_df).where(
            "is_removed IS NULL OR has_older"
        )
        for shard, segment in self._write(
            _Segment("merged", batch_id), compacted_df, len(layout)
        ).items():
            layout[shard].append(segment)

    def _with_room(self, layout: _ShardLayout) -> _ShardLayout:
        total_bytes = sum(seg.size for segments in layout for seg in segments)
        while (
            total_bytes > len(layout) * self._shelf_bytes
            and 2 * len(layout) <= _NUM_BUCKETS
        ):
            layout = _split_shards(layout)
        return layout

    def upsert(
        self, batch_id: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows` and return the written rows, excluding tombstones.

        Existing rows are deleted for the keys in `cleared` and for the keys marked `is_removed` in `rows`.
        """
        if cleared is not None:
            rows = union_all([rows, cleared.selectExpr("*", "true AS is_removed")])
        layout = self._layout(batch_id)
        for shard, segment in self._write(
            _Segment("changes", batch_id), rows, len(layout)
        ).items():
            layout[shard].append(segment)
        self._merge_crowded(batch_id, layout)
        self._layout_file(batch_id).create(json.dumps(self._with_room(layout)).encode())
        return (
            self.changes([batch_id]).where("is_removed IS NULL").select(*self.columns)
        )

    def shelves(self, before: int) -> int:
        return len(self._layout(before))

    def changes(self, batch_ids: Iterable[int]) -> DataFrame:
        """Return the change log of the given batches, with `batch_id` and with deletes marked `is_removed`."""
        folders = (
            self._folder(_Segment("changes", batch_id)) for batch_id in batch_ids
        )
        return self._scan(folders).select(*self._stored, "batch_id")

    def _matching(self, only: DataFrame, layout: _ShardLayout) -> DataFrame:
        """Return all versions of the rows matching `only`. Large key sets fall back to scanning their shards."""
        bucket_key, *other_keys = (key for key in self.keys if key in only.columns)
        lookup_df = only.selectExpr(self._bucket, bucket_key).dropna()
        num_shards = len(layout)
        lookup_rows = collect_distinct_if_small(
            lookup_df, MAX_EQUALITY_PREDICATES * min(num_shards, _MAX_SCANS)
        )
        if lookup_rows is None:
            shard_ids_df = lookup_df.selectExpr(_shard_id_expr(num_shards))
            shards_to_scan = (
                collect_distinct_if_small(shard_ids_df, num_shards)
                if num_shards > 1
                else [(0,)]
            )
            df = self._scan_runs({shard: layout[shard] for (shard,) in shards_to_scan})
            return among(df, only, [bucket_key, *other_keys])

        scans = [self._scan([])]
        for chunk in batched(lookup_rows, MAX_EQUALITY_PREDICATES):
            buckets, key_values = zip(*chunk, strict=True)
            shards_to_scan = {bucket * num_shards // _NUM_BUCKETS for bucket in buckets}
            df = self._scan_runs({shard: layout[shard] for shard in shards_to_scan})
            scans.append(
                df.where(equals_any_sql(["bucket"], zip(buckets))).where(
                    df[bucket_key].isin(*key_values)
                )
            )
        return (
            among(union_all(scans), only, [bucket_key, *other_keys])
            if other_keys
            else union_all(scans)
        )

    def read(self, before: int, only: DataFrame | None = None) -> DataFrame:
        """Return the table's state just before batch `before`.

        If `only` is given, return only the matching rows. It must have the first key column and may have others.
        """
        layout = self._layout(before)
        if only is None or not any(layout):
            df = self._scan_runs(dict(enumerate(layout)))
        else:
            df = self._matching(only, layout)
        if max(map(len, layout)) > 1 or _find_shards_in_shared_folders(layout):
            df = self._latest(df)
        return df.where("is_removed IS NULL").select(*self.columns)
