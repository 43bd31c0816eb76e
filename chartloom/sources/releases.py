"""Versioned snapshots (releases) of a database.

A job stages its tables in a new folder under `releases`, then commits by adding a small manifest,
`releases/<number>.release`, that lists the folders of every table. The manifest is published atomically, so
readers never see a partial release and a failed job has no visible effect.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from chartloom.runtime.filesystem import Location


@dataclass(frozen=True)
class Snapshot:
    """A release manifest. A table's rows are stored in `<name>.parquet` in each folder listed for it in `tables`.

    Number 0 represents the initial state before the first release.
    """

    number: int = 0
    published_at: str | None = None
    note: str | None = None
    tables: dict[str, list[str]] = field(default_factory=dict)


class ReleaseLog:
    """The commit log of releases for a database folder."""

    def __init__(self, spark: SparkSession, database_folder: str):
        self._spark = spark
        self.folder = f"{database_folder}/releases"

    def _pointer(self, number: int) -> Location:
        return Location(self._spark, f"{self.folder}/{number:06}.release")

    def numbers(self) -> list[int]:
        names = Location(self._spark, self.folder).children()
        return sorted(
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"(\d+)\.release", name))
        )

    def read(self, number: int | None = None) -> Snapshot:
        """Return the snapshot for a release number, defaulting to the latest."""
        release_numbers = self.numbers()
        if number is not None and number not in release_numbers:
            raise FileNotFoundError(f"there is no release {number} in {self.folder}")
        if not release_numbers:
            return Snapshot()
        return Snapshot(
            **json.loads(self._pointer(number or release_numbers[-1]).read())
        )

    def append(self, snapshot: Snapshot, staging_folder: str) -> None:
        """Commit a release from its staging folder, unless another job has already committed that number."""
        manifest = Location(self._spark, f"{staging_folder}/unpublished")
        manifest.create(json.dumps(asdict(snapshot), indent=1).encode())
        manifest.move_to(self._pointer(snapshot.number))
