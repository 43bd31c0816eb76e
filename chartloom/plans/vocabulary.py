"""Load vocabulary downloads into typed tables, and merge later downloads into a stored vocabulary.

Each load, copy and merge publishes one release of the vocabulary database. Releases are atomic and immutable,
so a conversion can be reproduced with the vocabulary it originally used.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from chartloom.operators.frames import conform_to_schema, exprs, union_all, with_exprs
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.filesystem import create_overwrite_writer
from chartloom.schemas.vocabulary import REQUIRED_TABLES, VOCABULARY_COLUMNS
from chartloom.sources.database import (
    Database,
    DraftRelease,
    Tables,
    empty_table,
    get_table_or_empty,
)
from chartloom.vocabulary.downloads import STORED_COLUMNS, Downloads, get_partition_dir
from chartloom.vocabulary.profile import get_largest_vocabularies
from chartloom.vocabulary.top_up import additions

log = logging.getLogger(__name__)

# The `download_id` of rows that existed before any download was merged.
BASE_DOWNLOAD = -1


def _materialize_table(draft: DraftRelease, table: str, rows: DataFrame) -> DataFrame:
    rows = conform_to_schema(rows, STORED_COLUMNS[table])
    create_overwrite_writer(rows).parquet(draft.path(table))
    return draft.spark.read.schema(rows.schema).parquet(draft.path(table))


def _write_download_report(downloads: Downloads, target: Database) -> None:
    """Log each rejected download, and write the `download_report` and `malformed_lines` tables."""
    for download_id, cause in downloads.refusals.items():
        log.warning("vocabulary download %s is refused: %s", download_id, cause)
    target.write_all(
        {
            "download_report": downloads.report,
            "malformed_lines": downloads.malformed_lines(),
        }
    )


def load(downloads: Downloads, target: Database) -> DataFrame:
    """Replace the tables of `target` with the accepted downloads, and return `Downloads.report`.

    Lines are parsed directly into the draft release, and the partitions of rejected downloads are then dropped.
    The release includes a profile of the largest vocabularies. If every download is rejected, nothing is published.
    """
    with DraftRelease(target) as draft:
        staged = replace(downloads, store=draft)

        def finalize_table(table: str) -> None:
            for download_id in staged.refusals:
                draft.discard(table, get_partition_dir(download_id))
            if not staged.offers(table):
                _materialize_table(draft, table, empty_table(draft.spark, table))

        def write_profile() -> None:
            draft.write(
                "vocabulary_profile",
                get_largest_vocabularies(staged.accepted_rows("concept")),
            )

        has_accepted_downloads = bool(staged.accepted_ids)
        run_concurrently(
            target.spark,
            [partial(_write_download_report, staged, target), write_profile],
        )
        if has_accepted_downloads:
            run_concurrently(
                target.spark,
                (partial(finalize_table, table) for table in VOCABULARY_COLUMNS),
            )
            draft.publish(f"vocabulary downloads {staged.accepted_ids} loaded")
    return staged.report


def copy(stored: Tables, target: Database) -> None:
    """Publish a copy of an externally written vocabulary to `target`, so downloads can be merged into it."""

    def copy_table(draft: DraftRelease, table: str) -> None:
        rows = get_table_or_empty(target.spark, stored, table)
        _materialize_table(
            draft, table, with_exprs(rows, download_id=str(BASE_DOWNLOAD))
        )

    with DraftRelease(target) as draft:
        run_concurrently(
            target.spark,
            (partial(copy_table, draft, table) for table in VOCABULARY_COLUMNS),
        )
        draft.publish("vocabulary copied", outdated=["vocabulary_profile"])


def _require_versioned_tables(target: Database) -> None:
    if not all(table in target for table in REQUIRED_TABLES):
        raise FileNotFoundError(
            f"no vocabulary to merge into at {target.folder}; load or copy one first"
        )
    for table in VOCABULARY_COLUMNS:
        if table not in target.snapshot.tables and table in target:
            raise ValueError(
                f"{target.path(table)} belongs to no release; merge into a copy of it"
            )


def merge(downloads: Downloads, target: Database) -> DataFrame:
    """Insert the rows of accepted downloads whose key is missing from the latest release of `target`.

    Only new rows are written. The new release appends their folders to those of the previous one, so existing
    rows are never modified and rows from an interrupted merge are never visible.
    Returns (download_id, table_name, offered, added, rows_after).
    """
    target.move_on()
    _require_versioned_tables(target)
    source_counts = downloads.report.where("accepted").selectExpr(
        "download_id", "table_name", "n_rows AS offered"
    )

    def merge_table(draft: DraftRelease, table: str) -> DataFrame:
        """Write the table's new rows. Return one row per row of the merged table, with `download_id` on new ones."""
        existing = get_table_or_empty(target.spark, target, table)
        dfs = [existing.select()]
        if downloads.offers(table):
            new_rows = additions(table, downloads.accepted_rows(table), existing)
            dfs.append(_materialize_table(draft, table, new_rows).select("download_id"))
        return with_exprs(union_all(dfs), table_name=f"'{table}'")

    with DraftRelease(target) as draft:
        tasks = [partial(merge_table, draft, table) for table in VOCABULARY_COLUMNS]
        *merged_dfs, _ = run_concurrently(
            target.spark, [*tasks, partial(_write_download_report, downloads, target)]
        )
        if downloads.accepted_ids:
            draft.publish(
                f"vocabulary downloads {downloads.accepted_ids} merged", extend=True
            )

    running_total = (
        "sum(added) OVER (PARTITION BY table_name ORDER BY download_id NULLS FIRST)"
    )
    return (
        union_all([source_counts, *merged_dfs])
        .groupBy("download_id", "table_name")
        .agg(*exprs("sum(offered) AS offered", "count_if(offered IS NULL) AS added"))
        .selectExpr("*", f"{running_total} AS rows_after")
        .where("offered IS NOT NULL")
    )
