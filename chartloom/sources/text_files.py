"""Read directory trees of text files as DataFrames, including empty and hidden files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.frames import exprs, range_filter_sql
from chartloom.operators.joins import lookup
from chartloom.runtime.scratch import materialize
from chartloom.sources import byte_ranges
from chartloom.sources.listing import FolderTree


@dataclass(frozen=True)
class TextFiles:
    """A set of files in `tree`, described by the `listed` DataFrame of (file_path, size, received_at).

    Files are read by byte range, falling back to Spark's text source on stores that only Spark can read.
    """

    tree: FolderTree
    listed: DataFrame

    @classmethod
    def below(cls, spark: SparkSession, folder: str) -> TextFiles:
        tree = FolderTree(spark, folder)
        return cls(tree, tree.list_files())

    def where(self, condition: str) -> TextFiles:
        return replace(self, listed=self.listed.where(condition))

    def only(self, paths: DataFrame) -> TextFiles:
        return replace(
            self,
            listed=materialize(
                self.listed.join(paths, "file_path", "left_semi"), "listing"
            ),
        )

    def without(self, paths: DataFrame) -> TextFiles:
        return replace(
            self,
            listed=materialize(
                self.listed.join(paths, "file_path", "left_anti"), "listing"
            ),
        )

    def lines(self) -> DataFrame:
        """Read lines as (file_path, line_no, line_text, received_at). Large files are split across tasks."""
        if self.tree.is_open:
            return byte_ranges.read_lines(self.tree, self.listed)
        with_row_ids = self._scan(lineSep="\n").selectExpr(
            "*", "monotonically_increasing_id() AS place"
        )
        lines = materialize(with_row_ids, "lines")
        offset_expr = (
            "sum(n) OVER (PARTITION BY file_path ORDER BY block) - n - first_place + 1"
        )
        block_offsets = (
            lines.groupBy("file_path", "block")
            .agg(*exprs("min(place) AS first_place", "count(*) AS n"))
            .join(self.listed, "file_path")
            .selectExpr("file_path", "block", "received_at", f"{offset_expr} AS shift")
        )
        with_offsets = lookup(lines, block_offsets, ["file_path", "block"], "inner")
        numbered = with_offsets.selectExpr(
            "file_path", "place + shift line_no", "value line_text", "received_at"
        )
        return numbered.union(
            self.listed.where("size = 0").selectExpr(
                "file_path", "1L", "''", "received_at"
            )
        )

    def bodies(self) -> DataFrame:
        """Read whole files as (file_path, body, received_at)."""
        if self.tree.is_open:
            return byte_ranges.read_bodies(self.tree, self.listed)
        scanned = lookup(
            self._scan(wholetext=True), self.listed, ["file_path"], "inner", self.listed
        )
        non_empty_files = scanned.selectExpr(
            "file_path", "value AS body", "received_at"
        )
        return non_empty_files.union(
            self.listed.where("size = 0").selectExpr("file_path", "''", "received_at")
        )

    def _scan(self, **options: str | bool) -> DataFrame:
        """Scan the listed files as (file_path, block, value). Path pruning is coarse and may keep other files."""
        scan = self.tree.spark.read.load(
            self.tree.folder, "text", recursiveFileLookup=True, **options
        )
        path_expr = f"{self.tree.path_of('_metadata.file_path')} AS file_path"
        df = scan.selectExpr(path_expr, "_metadata.file_block_start AS block", "value")
        for pruning_expr in ("file_path", "substring_index(file_path, '.', -1)"):
            df = df.where(
                range_filter_sql(self.listed.selectExpr(pruning_expr), pruning_expr)
            )
        return df
