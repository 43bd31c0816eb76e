"""Parse and validate vocabulary downloads: one tab-separated file per table, with a header line.

The files use no quoting or escaping, since names contain literal quotes and backslashes. Codes are kept as
strings to preserve leading zeros.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from chartloom.functions.dates import number_to_date, parse_date_number
from chartloom.functions.literals import is_in
from chartloom.functions.text import first_non_empty, parse_integer
from chartloom.operators.frames import exprs, literal_table, union_all, with_exprs
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.filesystem import create_overwrite_writer
from chartloom.schemas.vocabulary import REQUIRED_TABLES, VOCABULARY_COLUMNS
from chartloom.sources.database import Database
from chartloom.sources.deliveries import list_download_files, read_download

# Every stored row records the id of its source download.
STORED_COLUMNS = {
    table: columns | {"download_id": "bigint"}
    for table, columns in VOCABULARY_COLUMNS.items()
}

_REPORT_COLUMNS = {
    "download_id": "bigint",
    "table_name": "string",
    "n_rows": "bigint",
    "null_fields": "bigint",
    "n_malformed": "bigint",
    "accepted": "boolean",
    "cause": "string",
}


def _parse_field_expr(index: int, dtype: str) -> str:
    """Return SQL that parses a field as `dtype` (dates as numbers), giving null if it is empty or invalid."""
    raw_field = f"get(fields, {index})"
    return {
        "string": first_non_empty(raw_field),
        "date": parse_date_number(raw_field),
    }.get(dtype, parse_integer(raw_field, dtype))


def _parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse raw lines into a table's columns, keeping the text of malformed lines in `corrupt_record`.

    A line is valid if it has one field per column and every non-empty field parses.
    """
    columns = VOCABULARY_COLUMNS[table]
    empty_count = " + ".join(
        f"int(get(fields, {index}) = '')" for index in range(len(columns))
    )
    null_count = " + ".join(f"int({name} IS NULL)" for name in columns)
    is_valid = f"n_fields = {len(columns)} AND {null_count} = null_fields"
    parsed = (
        lines.where("line_no <> 1 AND line_text <> ''")
        .selectExpr("*", r"split(line_text, '\t', -1) AS fields")
        .selectExpr(
            "download_id",
            "line_text",
            "size(fields) AS n_fields",
            f"{empty_count} AS null_fields",
            *(
                f"{_parse_field_expr(index, dtype)} AS {name}"
                for index, (name, dtype) in enumerate(columns.items())
            ),
        )
    )
    date_exprs = {
        name: number_to_date(name) for name, dtype in columns.items() if dtype == "date"
    }
    corrupt_record_expr = f"if({is_valid}, NULL, line_text) AS corrupt_record"
    return with_exprs(parsed, **date_exprs).selectExpr(
        *STORED_COLUMNS[table], corrupt_record_expr, "null_fields"
    )


def get_partition_dir(download_id: int) -> str:
    """Return the name of a download's partition directory within each parsed table."""
    return f"download={download_id}"


class _ParseStats(NamedTuple):
    n_rows: int
    null_fields: int
    n_malformed: int


class _ParsedTable(NamedTuple):
    rows: DataFrame
    by_download: dict[int, _ParseStats]


@dataclass(frozen=True)
class Downloads:
    """Vocabulary downloads, given as raw `lines` with the schema of the `vocab_lines` landing table.

    On first use, each line is parsed, counted and written once, to `store` if given or to scratch space
    otherwise. If `files` lists the (download id, file name) of every non-empty file, no other scan is needed.
    """

    lines: DataFrame
    files: Sequence[tuple[int, str]] | None = None
    store: Database | None = None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, download_id: int
    ) -> Downloads:
        files = [
            (download_id, path.rpartition("/")[2])
            for path in list_download_files(spark, folder)
        ]
        return cls(read_download(spark, folder, download_id), files)

    def _write(
        self, table: str, files: Sequence[tuple[int, str]], store: Database
    ) -> _ParsedTable:
        table_files = [
            (download_id, name)
            for download_id, name in files
            if re.fullmatch(rf"(?ai:{table})\.csv", name)
        ]
        # Unlike a regex, an IN filter is pushed down to the scan, which then skips the other tables' lines.
        parsed = _parse_lines(
            self.lines.where(
                is_in("file_name", sorted({name for _, name in table_files}))
            ),
            table,
        )
        if not table_files:
            return _ParsedTable(parsed, {})

        def build_stats_expr(download_id: int) -> str:
            in_download = f"download_id = {download_id}"
            is_valid = f"download_id = {download_id} AND corrupt_record IS NULL"
            null_count = f"coalesce(sum(if({is_valid}, null_fields, 0)), 0)"
            return f"array(count_if({is_valid}), {null_count}, count_if({in_download}) - count_if({is_valid})) AS `{download_id}`"

        observation = Observation()
        observed = parsed.observe(
            observation,
            *exprs(
                *map(build_stats_expr, {download_id for download_id, _ in table_files})
            ),
        )
        output = observed.drop("null_fields").selectExpr("*", "download_id AS download")
        create_overwrite_writer(output, ["download"]).parquet(store.path(table))
        written = store.spark.read.schema(output.schema).parquet(store.path(table))
        return _ParsedTable(
            written,
            {
                int(download_id): _ParseStats(*metrics)
                for download_id, metrics in observation.get.items()
            },
        )

    @cached_property
    def _tables(self) -> dict[str, _ParsedTable]:
        spark, files = self.lines.sparkSession, self.files
        if files is None:
            is_table_file = is_in(
                "lower(file_name)", (f"{table}.csv" for table in VOCABULARY_COLUMNS)
            )
            files = (
                self.lines.select("download_id", "file_name")
                .where(is_table_file)
                .distinct()
                .collect()
            )
        store = Database.for_output(spark, None) if self.store is None else self.store
        write_tasks = (
            partial(self._write, table, files, store) for table in VOCABULARY_COLUMNS
        )
        return dict(
            zip(VOCABULARY_COLUMNS, run_concurrently(spark, write_tasks), strict=True)
        )

    @cached_property
    def _counts(self) -> dict[int, dict[str, _ParseStats]]:
        """Parse statistics by download id and table, for the tables each download has a file for."""
        stats_by_download = defaultdict(dict)
        for table, parsed in self._tables.items():
            for download_id, stats in parsed.by_download.items():
                stats_by_download[download_id][table] = stats
        return dict(sorted(stats_by_download.items()))

    @cached_property
    def refusals(self) -> dict[int, str]:
        """The reason for each rejected download, keyed by download id.

        Validation is all-or-nothing per download, because a partially loaded vocabulary silently maps codes
        to concept 0.
        """
        reasons = {}
        for download_id, table_stats in self._counts.items():
            if missing_tables := [
                table for table in REQUIRED_TABLES if table not in table_stats
            ]:
                reasons[download_id] = f"no file for {', '.join(missing_tables)}"
            elif malformed_tables := sorted(
                table for table, stats in table_stats.items() if stats.n_malformed
            ):
                reasons[download_id] = (
                    f"malformed lines in {', '.join(malformed_tables)}"
                )
        return reasons

    @property
    def accepted_ids(self) -> list[int]:
        return [
            download_id
            for download_id in self._counts
            if download_id not in self.refusals
        ]

    @property
    def report(self) -> DataFrame:
        """Row, null field and malformed line counts per download and table, with the validation result."""
        rows = (
            (
                download_id,
                table,
                *stats,
                download_id not in self.refusals,
                self.refusals.get(download_id),
            )
            for download_id, table_stats in self._counts.items()
            for table, stats in table_stats.items()
        )
        return literal_table(self.lines.sparkSession, rows, _REPORT_COLUMNS)

    def offers(self, table: str) -> bool:
        """Return whether any accepted download has rows for `table`."""
        return any(
            any(self._counts[download_id].get(table, ()))
            for download_id in self.accepted_ids
        )

    def accepted_rows(self, table: str) -> DataFrame:
        """Return the parsed rows of `table` from accepted downloads, with their `download_id`."""
        rows = self._tables[table].rows.select(*STORED_COLUMNS[table])
        return rows.where(is_in("download_id", self.accepted_ids))

    def malformed_lines(self) -> DataFrame:
        """Return (download_id, table_name, line_text) for every malformed line in the rejected downloads."""
        lines_per_table = (
            rows.selectExpr(
                "download_id", f"'{table}' AS table_name", "corrupt_record AS line_text"
            )
            for table, (rows, _) in self._tables.items()
        )
        return union_all(lines_per_table).where(
            f"{is_in('download_id', self.refusals)} AND line_text IS NOT NULL"
        )
