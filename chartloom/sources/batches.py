"""Parquet tables that are written incrementally, one batch at a time.

Each batch is written to its own folder. Writes are idempotent: a batch that is retried after a failure
overwrites that folder and reads only earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.literals import to_ddl
from chartloom.operators.frames import conform_to_schema, literal_table, union_all
from chartloom.operators.joins import among
from chartloom.runtime.filesystem import Location, create_overwrite_writer

# A batch is committed once its folder has a _SUCCESS marker, which the cluster config may have disabled.
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class AppendTable:
    """An append-only table, partitioned by batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        split_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self._split_by = list(split_by)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        names = Location(self.spark, self.path).children()
        batch_ids = sorted(
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        )
        batch_ids = [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
        while (
            batch_ids
            and not Location(
                self.spark, f"{self._folder(batch_ids[-1])}/_SUCCESS"
            ).exists()
        ):
            batch_ids.pop()
        return batch_ids

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and return its rows, read back from storage."""
        writer = create_overwrite_writer(
            conform_to_schema(rows, self.columns), self._split_by
        )
        writer.option(_SUCCESS_MARKER_OPTION, True).parquet(self._folder(batch_id))
        return self.read_batches([batch_id]).select(*self.columns)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` column."""
        columns = {**self.columns, "batch_id": "bigint"}
        if not batch_ids:
            return literal_table(self.spark, [], columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_batches(self.batches(before)).select(*self.columns)


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it writes.

    A batch writes only its changes, and reads keep the latest version of each key. A full snapshot is
    written every `snapshot_every` batches, which bounds the number of batches a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.columns = dict(columns)
        self.keys = list(keys)
        self.changes = AppendTable(
            spark, f"{path}/changes", {**columns, "is_removed": "boolean"}
        )
        self._snapshots = AppendTable(spark, f"{path}/snapshots", self.changes.columns)
        self._snapshot_every = snapshot_every

    def upsert(
        self, batch_id: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows` and return them. Existing rows for the keys in `cleared` are deleted."""
        if cleared is not None:
            rows = union_all([rows, cleared.selectExpr("*", "true AS is_removed")])
        written_df = self.changes.write(batch_id, rows)
        if (batch_id + 1) % self._snapshot_every == 0:
            last_snapshot_ids = self._snapshots.batches(before=batch_id)[-1:]
            self._snapshots.write(
                batch_id, self._merged(last_snapshot_ids, before=batch_id + 1)
            )
        return written_df.where("is_removed IS NULL").select(*self.columns)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table's state just before batch `before`.

        If `only` is given, a DataFrame with some or all of the key columns, only the matching rows are
        merged and returned.
        """
        return self._merged(self._snapshots.batches(before)[-1:], before, only)

    def fold(
        self, batch_id: int, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Aggregate `rows` with the stored rows for the same keys using `combine`, and upsert the result."""
        updates_df = combine(rows)
        if not self.changes.batches(before=batch_id):
            self.upsert(batch_id, updates_df)
            return
        updates_df.persist()
        try:
            self.upsert(
                batch_id,
                combine(
                    self.read(before=batch_id, only=updates_df).unionByName(updates_df)
                ),
            )
        finally:
            updates_df.unpersist()

    def history(self, before: int | None = None) -> DataFrame:
        """Return all current rows plus some superseded ones. Unlike `read`, this needs no shuffle."""
        df, _ = self._since(self._snapshots.batches(before)[-1:], before)
        return df.where("is_removed IS NULL").select(*self.columns)

    def _since(
        self, snapshot_ids: list[int], before: int | None
    ) -> tuple[DataFrame, int]:
        """Return the union of a snapshot and all later changes, and the number of batches read."""
        change_ids = [
            batch_id
            for batch_id in self.changes.batches(before)
            if batch_id > max(snapshot_ids, default=-1)
        ]
        df = self.changes.read_batches(change_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read_batches(snapshot_ids))
        return df, len(snapshot_ids) + len(change_ids)

    def _merged(
        self, snapshot_ids: list[int], before: int | None, only: DataFrame | None = None
    ) -> DataFrame:
        df, num_batches = self._since(snapshot_ids, before)
        if only is not None and num_batches:
            df = among(df, only, [key for key in self.keys if key in only.columns])
        if num_batches > 1:
            is_latest_expr = f"batch_id = max(batch_id) OVER (PARTITION BY {', '.join(self.keys)}) AS is_latest"
            df = df.selectExpr("*", is_latest_expr).where("is_latest")
        return df.where("is_removed IS NULL").select(*self.columns)
