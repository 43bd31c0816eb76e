"""Read raw health records and vocabulary downloads from landing tables or folders of files."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.bundle_lines import (
    is_bundle_line,
    is_bundle_start,
    extract_resource_json,
)
from chartloom.functions.dates import timestamp_literal
from chartloom.functions.literals import literal
from chartloom.functions.text import base_name
from chartloom.operators.frames import (
    conform_to_schema,
    union_all,
    with_exprs,
    range_filter_sql,
)
from chartloom.operators.joins import among, in_use
from chartloom.runtime.filesystem import Location
from chartloom.schemas.landing import LANDING_COLUMNS
from chartloom.sources.byte_ranges import read_entries
from chartloom.sources.database import Database, empty_table, get_table_or_empty
from chartloom.sources.text_files import TextFiles

# Spark gives all text output a .txt extension, so this library's exports are identified by file name prefix.
NDJSON_PART_PREFIX = "part-fhir-ndjson"
BUNDLE_PART_PREFIX = "part-fhir-bundles"

# JSON files up to this size are read as a single value. Larger files are read one resource at a time.
MAX_BODY_BYTES = 2**23

_LANDING_TABLES = ("export_lines", "json_files")

# Server search results are stored as search/<patient id>/<resource type>-<page number>.json.
_SEARCH_PAGE_PATTERN = r"r'(?:^|/)search/([^/]+)/([A-Za-z]+)-(\d{1,9})[^/]*\.json\z'"
_IS_SEARCH_PAGE = f"file_path RLIKE {_SEARCH_PAGE_PATTERN}"
_IS_NAMED_MANIFEST = f"{base_name('file_path')} = 'manifest.json'"
_IS_JSON = "endswith(file_path, '.json')"
_IS_JSON_SOURCE = f"{_IS_JSON} AND NOT {_IS_SEARCH_PAGE} AND NOT {_IS_NAMED_MANIFEST}"
_IS_LINE_DELIMITED = rf"file_path RLIKE r'(\.ndjson|(^|/)({NDJSON_PART_PREFIX}|{BUNDLE_PART_PREFIX})-\d+-[^/]+\.txt)\z'"


class Deliveries:
    """Raw input in the landing table schemas: `lines` as `export_lines` and `files` as `json_files`."""

    def __init__(self, lines_df: DataFrame, files_df: DataFrame):
        self.lines = lines_df
        self.files = files_df

    @staticmethod
    def from_tables(spark: SparkSession, folder: str) -> Deliveries:
        landing_db = Database(spark, folder)
        return Deliveries(
            *(get_table_or_empty(spark, landing_db, name) for name in _LANDING_TABLES)
        )

    @staticmethod
    def from_folder(
        spark: SparkSession,
        folder: str,
        seen: DataFrame | None = None,
        largest_body: int = MAX_BODY_BYTES,
    ) -> Deliveries:
        """Recursively read all `.ndjson` and `.json` files, and any exports written by this library.

        Manifests and search pages are identified by path. An empty NDJSON file is read as one blank line. A
        JSON file larger than `largest_body` bytes is read as one line per resource, numbered by entry position.
        """
        files = TextFiles.below(spark, folder)
        return _FileDeliveries(
            files if seen is None else files.without(seen), largest_body
        )

    @staticmethod
    def open(
        spark: SparkSession, folder: str, seen: DataFrame | None = None
    ) -> Deliveries:
        """Read the landing tables in `folder` if there are any, otherwise its raw files.

        Files whose `file_path` is in `seen` may be skipped to avoid reading them again.
        """
        landing_db = Database(spark, folder)
        if any(name in landing_db for name in _LANDING_TABLES):
            return Deliveries.from_tables(spark, folder)
        return Deliveries.from_folder(spark, folder, seen)

    @property
    def source_files(self) -> DataFrame:
        """The JSON files that contain records to convert."""
        return self.files.where("kind = 'source'")

    def only(self, paths_df: DataFrame) -> Deliveries:
        """Filter to the files whose `file_path` is in `paths_df`."""
        range_filter = range_filter_sql(paths_df, "file_path")
        lines_df, files_df = (df.where(range_filter) for df in (self.lines, self.files))
        # Line-delimited files are few and large, so their paths can often be broadcast even if all paths cannot.
        join_keys = ["file_path"]
        return Deliveries(
            among(lines_df, in_use(paths_df, lines_df, join_keys), join_keys),
            among(files_df, paths_df, join_keys),
        )

    def received_before(self, cutoff: datetime) -> Deliveries:
        """Filter to the data received before `cutoff`."""
        return self._where(f"received_at < {timestamp_literal(cutoff)}")

    def _where(self, condition: str) -> Deliveries:
        return Deliveries(self.lines.where(condition), self.files.where(condition))

    def source_paths(self) -> DataFrame:
        """Return the distinct `file_path` of every source file, including those that cannot be parsed."""
        return (
            self.lines.select("file_path")
            .union(self.source_files.select("file_path"))
            .distinct()
        )

    def all_paths(self) -> DataFrame:
        """Return `source_paths` plus the paths of manifests and search pages."""
        return (
            self.lines.select("file_path")
            .union(self.files.select("file_path"))
            .distinct()
        )


def _to_json_files(files: TextFiles) -> DataFrame:
    """Read whole files into the `json_files` schema. A Bundle for patient ID 'manifest' is not a manifest."""
    kind_expr = f"""CASE
        WHEN {_IS_NAMED_MANIFEST} AND NOT {is_bundle_start("body")} THEN 'manifest'
        WHEN {_IS_SEARCH_PAGE} THEN 'search_page'
        ELSE 'source' END"""
    search_exprs = [
        f"nullif(regexp_extract(file_path, {_SEARCH_PAGE_PATTERN}, {group}), '') AS {name}"
        for group, name in enumerate(
            ("search_patient", "search_type", "page_no"), start=1
        )
    ]
    return conform_to_schema(
        files.bodies().selectExpr("*", f"{kind_expr} AS kind", *search_exprs),
        LANDING_COLUMNS["json_files"],
    )


class _FileDeliveries(Deliveries):
    """Deliveries read from a folder tree. Filters are pushed down to the listing, so excluded files are never opened."""

    def __init__(self, text_files: TextFiles, largest_body: int):
        self._found = text_files
        self._largest_body = largest_body
        self._is_large = f"({_IS_JSON_SOURCE} AND size > {int(largest_body)} AND {text_files.tree.is_open})"

    @cached_property
    def lines(self) -> DataFrame:
        is_bundle_export = f"startswith({base_name('file_path')}, '{BUNDLE_PART_PREFIX}') AND endswith(file_path, '.txt')"
        text_expr = f"if({is_bundle_export} AND {is_bundle_line('line_text')}, {extract_resource_json('line_text')}, line_text)"
        lines_df = with_exprs(
            self._found.where(_IS_LINE_DELIMITED).lines(), line_text=text_expr
        )
        large_files = self._found.where(self._is_large)
        return (
            lines_df
            if large_files.listed.isEmpty()
            else lines_df.union(read_entries(large_files.tree, large_files.listed))
        )

    @cached_property
    def files(self) -> DataFrame:
        return _to_json_files(self._found.where(f"{_IS_JSON} AND NOT {self._is_large}"))

    def only(self, paths_df: DataFrame) -> Deliveries:
        return _FileDeliveries(self._found.only(paths_df), self._largest_body)

    def _where(self, condition: str) -> Deliveries:
        return _FileDeliveries(self._found.where(condition), self._largest_body)

    def source_paths(self) -> DataFrame:
        name_matches_df = self._found.listed.where(
            f"{_IS_LINE_DELIMITED} OR {_IS_JSON_SOURCE}"
        )
        content_matches_df = _to_json_files(
            self._found.where(_IS_NAMED_MANIFEST)
        ).where("kind = 'source'")
        return name_matches_df.select("file_path").union(
            content_matches_df.select("file_path")
        )

    def all_paths(self) -> DataFrame:
        return self._found.listed.where(f"{_IS_LINE_DELIMITED} OR {_IS_JSON}").select(
            "file_path"
        )


def list_download_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the non-empty `.csv` files in an unpacked vocabulary download."""
    uris = spark.read.text(
        str(folder), pathGlobFilter="*.csv", recursiveFileLookup=True
    ).inputFiles()
    return [path for path in map(unquote, uris) if Location(spark, path).size()]


def read_download(spark: SparkSession, folder: str, download_id: int) -> DataFrame:
    """Read the few files of an unpacked vocabulary download into the `vocab_lines` schema.

    `line_no` only needs to identify the header, so all other lines get 2, which avoids an extra pass over
    the files. Each file is scanned separately, so its header is the first row of the first block.
    """
    line_no_expr = "if(monotonically_increasing_id() = 0 AND _metadata.file_block_start = 0, 1L, 2L)"
    file_dfs = [empty_table(spark, "vocab_lines")]
    for path in list_download_files(spark, folder):
        lines_df = spark.read.text(path).selectExpr(
            f"{line_no_expr} AS line_no", "value AS line_text"
        )
        file_dfs.append(with_exprs(lines_df, file_name=base_name(literal(path))))
    return with_exprs(union_all(file_dfs), download_id=f"{int(download_id)}L")
