"""Insert-only vocabulary merges. Existing rows are never updated, since converted data references them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from chartloom.functions.literals import stack
from chartloom.operators.frames import exprs
from chartloom.operators.joins import lookup
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.scratch import materialize
from chartloom.schemas.vocabulary import VOCABULARY_COLUMNS, VOCABULARY_KEYS
from chartloom.sources.database import Tables
from chartloom.vocabulary.downloads import Downloads


def additions(table: str, offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of `offered` to insert when downloads are merged in ascending `download_id` order.

    No per-download pass is needed: each new key is taken from the first download that contains it, including
    any duplicates in that download. A key containing a null never matches, so its row is always inserted.
    """
    keys = list(VOCABULARY_KEYS[table])
    new_keys = (
        offered.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*exprs("min(download_id) AS first_download"))
        .join(stored, keys, "left_anti")
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    new_rows = lookup(offered, new_keys, keys).where(
        f"download_id = first_download OR {has_null_key}"
    )
    return new_rows.select(*offered.columns)


def merge_downloads(
    stored: Tables, downloads: Downloads, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the named tables with the accepted downloads merged in, without modifying `stored`."""

    def merge_table(table: str) -> DataFrame:
        columns = list(VOCABULARY_COLUMNS[table])
        new_rows = additions(table, downloads.accepted_rows(table), stored[table])
        return (
            stored[table]
            .select(columns)
            .union(materialize(new_rows.select(columns), "additions"))
        )

    merged_tables = run_concurrently(
        downloads.report.sparkSession,
        (partial(merge_table, table) for table in table_names),
    )
    return dict(zip(table_names, merged_tables, strict=True))


def find_ignored_updates(offered: DataFrame, concept: DataFrame) -> DataFrame:
    """Return the column-level changes to stored concepts that an insert-only merge ignores."""
    attributes = [
        name for name in VOCABULARY_COLUMNS["concept"] if name != "concept_id"
    ]
    unpivot_exprs = [
        f"'{name}', string(stored.{name}), string({name})" for name in attributes
    ]
    stored = concept.selectExpr(
        "concept_id", f"struct({', '.join(attributes)}) AS stored"
    )
    return (
        lookup(offered, stored, ["concept_id"], "inner")
        .selectExpr(
            "download_id",
            "concept_id",
            stack(unpivot_exprs, "column_name, stored_value, offered_value"),
        )
        .where("stored_value IS DISTINCT FROM offered_value")
        .distinct()
    )
