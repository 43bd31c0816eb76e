"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import date, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chartloom.crosscheck import load_statement
from chartloom.operators.frames import literal_table
from chartloom.sources.database import DECLARED_COLUMNS

BASE_DATE = date(2015, 1, 1)


def day(offset: int | None) -> date | None:
    return None if offset is None else BASE_DATE + timedelta(days=offset)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a 'name type, name type' schema string and row tuples."""
    return literal_table(
        spark, rows, dict(column.split() for column in schema.split(","))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from dicts using the table's declared schema. Missing columns are null."""
    columns = DECLARED_COLUMNS[name]
    return literal_table(
        spark, [[row.get(column) for column in columns] for row in rows], columns
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, 0 if value is None else value) for value in row]


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    column_values = [
        arrow_table[column].to_pylist()
        for column in columns or arrow_table.column_names
    ]
    return sorted(zip(*column_values, strict=True), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected), strict=True
    ):
        is_close = (
            (
                math.isclose(a, b, rel_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(is_close), f"{actual_row} != {expected_row}"


@contextmanager
def stage_total(spark: SparkSession, metric: str) -> Iterator[Callable[[], int]]:
    """Yield a function that sums a stage metric across the jobs run inside the `with` block."""
    sc, job_group = spark.sparkContext, uuid4().hex

    def sum_metric() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo,
            sc.statusTracker().getJobIdsForGroup(job_group),
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        # In a long session, Spark may evict skipped stages from the status store at any time.
        # They ran no tasks, so omitting them does not change the total.
        retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
        attempts = map(sc._jsc.sc().statusStore().lastStageAttempt, retained_stage_ids)
        return sum(getattr(attempt, metric)() for attempt in attempts)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield sum_metric
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def track_rows_read(spark: SparkSession) -> AbstractContextManager[Callable[[], int]]:
    """Yield a function that returns the number of rows read from storage inside the `with` block."""
    return stage_total(spark, "inputRecords")


class DuckDbClient:
    """Query a folder of Parquet tables, or its latest release, with DuckDB."""

    def __init__(self, folder: str | Path):
        self._connection = duckdb.connect()
        table_paths = {path.stem: [path] for path in Path(folder).glob("*.parquet")}
        for release_file in sorted(Path(folder).glob("releases/*.release"))[-1:]:
            for name, data_dirs in json.loads(release_file.read_text())[
                "tables"
            ].items():
                table_paths[name] = [
                    release_file.parent / subdir / f"{name}.parquet"
                    for subdir in data_dirs
                ]
        for name, paths in table_paths.items():
            candidates = (
                file for path in paths for file in (path, *path.rglob("*.parquet"))
            )
            files = [str(file) for file in candidates if file.is_file()]
            if files:
                self._connection.execute(
                    f"""CREATE VIEW "{name}" AS FROM read_parquet({files})"""
                )

    def run(self, query: str) -> pa.Table:
        return self._connection.sql(query).to_arrow_table()

    def expected(self, name: str) -> pa.Table:
        return self.run(load_statement(name))
