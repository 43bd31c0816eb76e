"""List and restore a database's published releases, and diff two releases of a CDM."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.conversion.resources import LOAD_ORDER
from chartloom.derived.events import union_events
from chartloom.operators.frames import exprs, literal_table
from chartloom.runtime.filesystem import Location
from chartloom.schemas.cdm import FACT_TABLES
from chartloom.sources.database import Database, DraftRelease, Tables

_CHANGE_TYPE_SQL = """CASE
    WHEN old_table IS NULL THEN 'added'
    WHEN new_table IS NULL THEN 'removed'
    WHEN old_table <> new_table THEN 'moved'
    WHEN old_concept_id IS DISTINCT FROM new_concept_id THEN 'remapped'
    WHEN old_id <> new_id THEN 'renumbered'
    ELSE 'kept' END"""
_COMPARED_COLUMNS = {"table": "cdm_table", "id": "row_id", "concept_id": "concept_id"}


def list_release_folders(database: Database) -> DataFrame:
    """Return (release, published_at, note, folder, in_use) for each release folder of a database.

    The library never deletes these folders. `in_use` means the latest release references the folder; otherwise
    only readers of earlier releases need it. A null `release` indicates a job that is still running or was killed.
    """
    log = database.releases
    snapshots = [log.read(number) for number in log.numbers()]
    folder_sets = [
        {folder for folders in snapshot.tables.values() for folder in folders}
        for snapshot in snapshots
    ]
    rows = []
    for folder in Location(database.spark, log.folder).children():
        if "-" in folder:
            earliest = next(
                (
                    snap
                    for snap, used in zip(snapshots, folder_sets, strict=True)
                    if folder in used
                ),
                None,
            )
            metadata = (
                (earliest.number, earliest.published_at, earliest.note)
                if earliest
                else (None, None, None)
            )
            rows.append(
                (
                    *metadata,
                    f"{log.folder}/{folder}",
                    bool(folder_sets) and folder in folder_sets[-1],
                )
            )
    string_columns = dict.fromkeys(("published_at", "note", "folder"), "string")
    return literal_table(
        database.spark, rows, {"release": "int", **string_columns, "in_use": "boolean"}
    )


def restore_release(database: Database, release_number: int) -> None:
    """Roll back to an earlier release by republishing it, without copying any data."""
    with DraftRelease(database, base=release_number) as draft:
        draft.publish(f"release {release_number} restored")


def _read_loaded_resources(cdm: Tables, prefix: str) -> DataFrame:
    """Return each loaded resource's source position, type, CDM table, row id and, for facts, concept id."""
    concepts = union_events(cdm, FACT_TABLES).select(*_COMPARED_COLUMNS.values())
    row_ids = cdm["etl_row_ids"].withColumnRenamed("destination", "cdm_table")
    aliases = (
        f"{column} AS {prefix}_{name}"
        for name, column in {"type": "resource_type", **_COMPARED_COLUMNS}.items()
    )
    return row_ids.join(concepts, ["cdm_table", "row_id"], "left").selectExpr(
        *LOAD_ORDER, *aliases
    )


def compare_releases(old: Tables, new: Tables) -> DataFrame:
    """Return the old and new table, id and concept, and the `change` type, for each resource in either release.

    Ids shift whenever an earlier file gains a row, so the join key is the resource's position in the deliveries.
    The result therefore also maps ids saved from the old release to those of the new one.
    """
    joined = _read_loaded_resources(old, "old").join(
        _read_loaded_resources(new, "new"), list(LOAD_ORDER), "full"
    )
    compared_columns = (
        f"{prefix}_{name}" for prefix in ("old", "new") for name in _COMPARED_COLUMNS
    )
    resource_type = "coalesce(new_type, old_type) AS resource_type"
    return joined.selectExpr(
        *LOAD_ORDER, resource_type, f"{_CHANGE_TYPE_SQL} AS change", *compared_columns
    )


def summarise_changes(changes: DataFrame) -> DataFrame:
    """Count the resources in the output of `compare_releases` by change type, old table and new table."""
    return changes.groupBy("change", "old_table", "new_table").agg(
        *exprs("count(*) AS resources")
    )
