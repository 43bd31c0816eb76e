"""Resource keys and version resolution for resources that are delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.conversion.visits import with_provider_and_care_site_keys
from chartloom.functions.dates import parse_instant
from chartloom.functions.literals import is_in
from chartloom.operators.frames import exprs, union_all, with_exprs
from chartloom.operators.joins import lookup, split_by_keys
from chartloom.runtime.scratch import materialize

RESOURCE_KEY = "resource_key"

# The resource type referenced by each of a record's join keys.
RESOURCE_TYPE_BY_JOIN_KEY = {
    "patient_key": "Patient",
    "visit_key": "Encounter",
    "provider_key": "Practitioner",
    "care_site_key": "Organization",
}

_UNDATED_SENTINEL = -(2**62)


def with_resource_keys(df: DataFrame) -> DataFrame:
    """Add the `Type/id` key. A resource without an id cannot be updated and is keyed by its file position."""
    return with_exprs(
        df,
        **{
            RESOURCE_KEY: "coalesce(resource_type || '/' || resource_id, pos || '#' || file_path)"
        },
    )


def key_may_match_types(types: Sequence[str]) -> str:
    """Return a SQL predicate for keys that may belong to `types`. Positional keys have no type and always match."""
    key_prefix = f"substring_index({RESOURCE_KEY}, '/', 1)"
    return f"({is_in(key_prefix, types)} OR contains({key_prefix}, '#'))"


def targets(records: DataFrame, *join_keys: str) -> DataFrame:
    """Return (resource_key, target) for every resource that a record references through `join_keys`."""
    target_keys = ", ".join(
        f"'{RESOURCE_TYPE_BY_JOIN_KEY[join_key]}/' || {join_key}"
        for join_key in join_keys
    )
    return with_provider_and_care_site_keys(records).selectExpr(
        RESOURCE_KEY, f"explode(array_compact(array({target_keys}))) AS target"
    )


def mark_current(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `is_current` to `incoming` records: true unless another incoming or `stored` version takes precedence.

    The latest `meta.lastUpdated` wins, and undated versions rank lowest. Ties go to the last version to
    arrive, except for organizations and practitioners, where the first wins, as in a full conversion.

    Most resources arrive only once, so only key hashes are shuffled to find candidate duplicates, and only
    those records are compared.
    """
    stored_versions = materialize(
        stored.select(RESOURCE_KEY, "updated_text", "file_path", "pos"), "versions"
    )
    incoming_hashed, stored_hashed = (
        with_exprs(df, key_hash=f"xxhash64({RESOURCE_KEY})")
        for df in (incoming, stored_versions)
    )
    hash_counts = (
        incoming_hashed.select("key_hash")
        .union(stored_hashed.select("key_hash"))
        .groupBy("key_hash")
        .count()
    )
    duplicate_candidates, unique_records = split_by_keys(
        incoming_hashed, hash_counts.where("count > 1"), ["key_hash"]
    )
    resolved = _compare_versions(
        materialize(duplicate_candidates.drop("key_hash"), "repeated"), stored_versions
    )
    return union_all(
        [
            with_exprs(unique_records.drop("key_hash"), is_current="true"),
            materialize(resolved, "compared"),
        ]
    )


def _compare_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    updated_expr = f"coalesce(unix_micros({parse_instant('updated_text')}), {_UNDATED_SENTINEL}L) AS updated"
    incoming_position, stored_position = (
        f"struct({is_new} AS is_new, file_path, pos)" for is_new in ("true", "false")
    )
    versions = incoming.selectExpr(
        RESOURCE_KEY, updated_expr, f"{incoming_position} AS place"
    ).union(stored.selectExpr(RESOURCE_KEY, updated_expr, stored_position))
    first_wins_ties = (
        f"substring_index({RESOURCE_KEY}, '/', 1) IN ('Organization', 'Practitioner')"
    )
    winner_expr = f"if({first_wins_ties}, min(struct(-updated, place)).place, max(struct(updated, place)).place)"
    winners = versions.groupBy(RESOURCE_KEY).agg(
        *exprs(f"{winner_expr} AS winner", "count(*) AS copies")
    )
    with_winner = lookup(
        incoming, winners.where("copies > 1").drop("copies"), [RESOURCE_KEY]
    )
    return with_winner.selectExpr(
        "*", f"coalesce(winner = {incoming_position}, true) AS is_current"
    ).drop("winner")
