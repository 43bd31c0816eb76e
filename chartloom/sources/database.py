"""A folder of Parquet tables, each stored as `<name>.parquet` at the top level or in a versioned release."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.literals import to_ddl
from chartloom.operators.frames import conform_to_schema, literal_table
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.filesystem import (
    Location,
    ManagedFolder,
    optimize_for_lookups,
    create_overwrite_writer,
)
from chartloom.runtime.scratch import new_scratch_path
from chartloom.schemas.cdm import CDM_COLUMNS
from chartloom.schemas.landing import LANDING_COLUMNS
from chartloom.schemas.reports import REPORT_COLUMNS
from chartloom.schemas.settings import SETTING_COLUMNS
from chartloom.schemas.vocabulary import VOCABULARY_COLUMNS
from chartloom.sources.releases import ReleaseLog, Snapshot

# Job inputs, keyed by table name: a `Database` or a plain dict of DataFrames.
Tables = Mapping[str, DataFrame]

DECLARED_COLUMNS = (
    LANDING_COLUMNS
    | VOCABULARY_COLUMNS
    | CDM_COLUMNS
    | REPORT_COLUMNS
    | SETTING_COLUMNS
)

# Key columns of the tables that serve point lookups.
_LOOKUP_KEYS = {
    "etl_provenance": ("cdm_table", "cdm_pk"),
    "etl_row_ids": ("destination", "row_id"),
}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return literal_table(spark, [], DECLARED_COLUMNS[name])


def get_table_or_empty(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    return tables[name] if name in tables else empty_table(spark, name)


class Database(Tables):
    """A mapping of table names to DataFrames, backed by one folder.

    Known tables are read with their declared schema, so columns missing from an extract are read
    as null. Audits pass `as_stored=True` to get the exact schema of the files.

    If the folder has releases, the instance is pinned to `release`, or by default to the latest one when it
    is opened. Later releases do not affect it. Tables not listed in the release are read from the top level.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_stored: bool = False,
        release: int | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.releases = ReleaseLog(spark, self.folder)
        self.snapshot = self.releases.read(release)
        self._as_stored = as_stored
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def for_output(spark: SparkSession, folder: str | None) -> Database:
        """Open the database in `folder`, or in a new scratch folder for a dry run without one."""
        return Database(spark, folder or new_scratch_path(spark, "output"))

    def move_on(self, release: int | None = None) -> None:
        """Switch to another release, by default the latest."""
        self.snapshot, self._opened = self.releases.read(release), {}

    def paths(self, name: str) -> list[str]:
        """Return a table's data paths. A table that was appended to across releases has several."""
        folders = [
            f"{self.releases.folder}/{release_dir}"
            for release_dir in self.snapshot.tables.get(name, ())
        ]
        return [f"{folder}/{name}.parquet" for folder in folders or [self.folder]]

    def path(self, name: str) -> str:
        path, *other_paths = self.paths(name)
        if other_paths:
            raise ValueError(
                f"{name} lies in several releases of {self.folder}; only a new one changes it"
            )
        return path

    def is_same_as(self, other: Tables) -> bool:
        """Return whether `other` refers to the same release of the same folder."""
        if not isinstance(other, Database) or other.snapshot != self.snapshot:
            return False
        return (
            Location(self.spark, self.folder).uri()
            == Location(self.spark, other.folder).uri()
        )

    def __contains__(self, name: object) -> bool:
        return (
            name in self._opened
            or Location(self.spark, self.paths(str(name))[0]).exists()
        )

    def __iter__(self) -> Iterator[str]:
        entries = Location(self.spark, self.folder).children()
        unversioned = (
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        )
        versioned = self.snapshot.tables
        return (
            name
            for name in sorted({*unversioned, *versioned})
            if name not in versioned or name in self
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read
            if name in DECLARED_COLUMNS and not self._as_stored:
                reader = reader.schema(to_ddl(DECLARED_COLUMNS[name]))
            if name in VOCABULARY_COLUMNS and name in self.snapshot.tables:
                reader = reader.option("recursiveFileLookup", True)
            self._opened[name] = reader.parquet(*self.paths(name))
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream. CDM tables also include their arrival time, `loaded_at`."""
        columns = DECLARED_COLUMNS[name] | (
            {"loaded_at": "timestamp"} if name in CDM_COLUMNS else {}
        )
        reader = self.spark.readStream.schema(to_ddl(columns))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a path to a single file, so use a glob, which matches a file or a folder.
        folder, _, basename = self.path(name).rpartition("/")
        return reader.parquet(f"{folder}/{{{basename}}}")

    def write(
        self, name: str, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table in place and read it back. To replace several atomically, see `DraftRelease`.

        A known table is conformed to its declared schema and column order, with missing columns set to null.
        """
        if name in DECLARED_COLUMNS:
            rows = conform_to_schema(rows, DECLARED_COLUMNS[name])
        if name in _LOOKUP_KEYS:
            writer = optimize_for_lookups(
                create_overwrite_writer(
                    rows.sortWithinPartitions(*_LOOKUP_KEYS[name]), split_by
                )
            )
        else:
            writer = create_overwrite_writer(rows, split_by)
        writer.parquet(self.path(name))
        self._opened[name] = self.spark.read.schema(rows.schema).parquet(
            self.path(name)
        )
        return self._opened[name]

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a known table, creating it if it does not exist."""
        conform_to_schema(rows, DECLARED_COLUMNS[name]).write.parquet(
            self.path(name), mode="append"
        )
        self.refresh(name)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        """Overwrite several tables concurrently. Tables given as callables are also built concurrently."""

        def write_table(name: str) -> None:
            source = tables[name]
            self.write(name, source if isinstance(source, DataFrame) else source())

        run_concurrently(self.spark, (partial(write_table, name) for name in tables))

    def refresh(self, name: str) -> None:
        """Invalidate the cached file listing of a table that was modified outside of `write`."""
        self._opened.pop(name, None)


class DraftRelease(Database):
    """A context manager that stages the next release of a database.

    Tables are written to a new folder that is invisible to readers and is deleted if the block exits before
    `publish`. Tables that the draft does not write are inherited from release `base`, by default the latest.
    """

    def __init__(self, target: Database, base: int | None = None):
        target.move_on()
        self._target = target
        self._number = target.snapshot.number + 1
        self._base = target.snapshot if base is None else target.releases.read(base)
        self._own = ManagedFolder(
            target.spark, target.releases.folder, f"{self._number:06}"
        )
        self._may_be_in_use = False
        super().__init__(target.spark, self._own.path)

    def __enter__(self) -> DraftRelease:
        return self

    def __exit__(self, *_: object) -> None:
        if not self._may_be_in_use:
            self._own.remove()

    def discard(self, name: str, partition: str) -> None:
        """Delete a partition of a table that was written to this draft."""
        self._own.remove(f"{name}.parquet", partition)
        self.refresh(name)

    def publish(
        self, note: str, extend: bool = False, outdated: Iterable[str] = ()
    ) -> None:
        """Commit the draft. Its tables replace those with the same names, or are appended to them if `extend`.

        Other tables carry over, except those in `outdated`, which are absent until they are written for the
        new release. Raises FileExistsError if another job has published since the draft was created.
        """
        tables = dict(self._base.tables)
        for name in (*self, *outdated):
            tables[name] = [*(tables.get(name, ()) if extend else ()), self._own.name]
        snapshot = Snapshot(
            self._number, datetime.now(UTC).isoformat(timespec="seconds"), note, tables
        )
        self._may_be_in_use = tables != self._base.tables
        try:
            self._target.releases.append(snapshot, self.folder)
        except FileExistsError:
            self._may_be_in_use = False
            raise
        self._target.move_on(self._number)
