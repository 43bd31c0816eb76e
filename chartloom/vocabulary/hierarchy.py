"""Concept hierarchy traversal. `concept_ancestor` is a transitive closure, so one join covers any depth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chartloom.functions.literals import is_in, stack
from chartloom.operators.frames import exprs
from chartloom.operators.graphs import nearest_targets, shortest_paths
from chartloom.operators.joins import in_use, lookup
from chartloom.operators.sizes import fits_broadcast
from chartloom.runtime.scratch import materialize
from chartloom.sources.database import Tables


def _expand_roots(
    vocabulary: Tables, root_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return (concept_id, root) for each existing root and its valid descendants. May contain duplicates."""
    concept = vocabulary["concept"]
    descendants = (
        vocabulary["concept_ancestor"]
        .selectExpr(
            "descendant_concept_id AS concept_id", "ancestor_concept_id AS root"
        )
        .join(concept.where("invalid_reason IS NULL"), "concept_id", "left_semi")
    )
    self_pairs = concept.selectExpr("concept_id", "concept_id AS root")
    return descendants.union(self_pairs).where(
        "true" if root_ids is None else is_in("root", root_ids)
    )


def build_concept_sets_by_root(vocabulary: Tables, roots: DataFrame) -> DataFrame:
    """Return (root, concept_id) for the concept set of each `root` in `roots`, which may be of any size."""
    return lookup(_expand_roots(vocabulary), roots, ["root"], "left_semi").distinct()


def build_concept_sets(
    vocabulary: Tables, roots_by_codeset: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Return (codeset_id, concept_id) for each concept set's existing roots and their valid descendants."""
    all_root_ids = sorted(
        {root_id for root_ids in roots_by_codeset.values() for root_id in root_ids}
    )
    membership_exprs = [
        f"{int(codeset_id)}, {is_in('root', root_ids)}"
        for codeset_id, root_ids in roots_by_codeset.items()
    ]
    return (
        _expand_roots(vocabulary, all_root_ids)
        .selectExpr("concept_id", stack(membership_exprs, "codeset_id, belongs"))
        .where("belongs")
        .select("codeset_id", "concept_id")
        .distinct()
    )


def filter_by_concept_set(
    events: DataFrame, vocabulary: Tables, root_ids: Sequence[int]
) -> DataFrame:
    """Return the events whose `concept_id` is in the concept set defined by `root_ids`."""
    return lookup(
        events,
        _expand_roots(vocabulary, root_ids).select("concept_id"),
        ["concept_id"],
        "left_semi",
    )


def expand_to_ancestors(df: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct `family_id`: its own `concept_id` and each ancestor.

    If the closure is too large to broadcast, it is first filtered to the concepts in `df`. That requires an
    extra scan of `df`, so it is materialized to avoid recomputation.
    """
    ancestor_pairs = concept_ancestor.selectExpr(
        "descendant_concept_id AS concept_id", "ancestor_concept_id"
    )
    if not fits_broadcast(ancestor_pairs):
        df = materialize(df, "family-members")
    ancestor_or_self = (
        "explode(array(ancestor_concept_id, concept_id)) AS listed_family"
    )
    families = (
        in_use(ancestor_pairs, df, ["concept_id"])
        .selectExpr("concept_id", ancestor_or_self)
        .distinct()
    )
    joined = lookup(df, families, ["concept_id"])
    return joined.selectExpr(
        "*", "coalesce(listed_family, concept_id) AS family_id"
    ).drop("listed_family")


def get_ancestors(concepts: DataFrame, vocabulary: Tables) -> DataFrame:
    """Return the ancestors of each distinct `concept_id`, with their names and levels of separation."""
    ancestor_names = vocabulary["concept"].selectExpr(
        "concept_id AS ancestor_concept_id", "concept_name AS ancestor_name"
    )
    ancestor_pairs = vocabulary["concept_ancestor"].withColumnRenamed(
        "descendant_concept_id", "concept_id"
    )
    ancestors = ancestor_pairs.join(
        concepts.select("concept_id").distinct(), "concept_id", "left_semi"
    )
    return lookup(
        ancestors, ancestor_names, ["ancestor_concept_id"], "inner"
    ).selectExpr(
        "concept_id",
        "ancestor_concept_id",
        "ancestor_name",
        "min_levels_of_separation AS levels",
    )


def get_descendants(concepts: DataFrame, vocabulary: Tables) -> DataFrame:
    """Return the descendants of each `concept_id`, with their names, validity and levels of separation."""
    ancestor_ids = concepts.selectExpr("concept_id AS ancestor_concept_id")
    return (
        lookup(
            vocabulary["concept_ancestor"],
            ancestor_ids,
            ["ancestor_concept_id"],
            "left_semi",
        )
        .withColumnRenamed("descendant_concept_id", "concept_id")
        .join(vocabulary["concept"], "concept_id")
        .selectExpr(
            "ancestor_concept_id",
            "concept_id",
            "concept_name",
            "invalid_reason",
            "min_levels_of_separation AS levels",
        )
    )


def _get_relationship_edges(vocabulary: Tables, relationship_id: str) -> DataFrame:
    return (
        vocabulary["concept_relationship"]
        .where(f"relationship_id = '{relationship_id}' AND invalid_reason IS NULL")
        .selectExpr("concept_id_1 AS source", "concept_id_2 AS target")
    )


def find_closure_gaps(vocabulary: Tables) -> DataFrame:
    """Return the ancestor pairs implied by 'Is a' edges but missing from `concept_ancestor`.

    Concept sets are built from that table, so a missing pair makes cohorts miss a diagnosis or drug.
    """
    join_keys = ["ancestor_concept_id", "descendant_concept_id"]
    implied_pairs = shortest_paths(
        _get_relationship_edges(vocabulary, "Is a")
    ).selectExpr(
        "target AS ancestor_concept_id",
        "source AS descendant_concept_id",
        "hops AS min_levels_of_separation",
    )
    return implied_pairs.join(
        vocabulary["concept_ancestor"].select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )


def resolve_replacements(vocabulary: Tables) -> DataFrame:
    """Map each deprecated concept to the nearest standard concept in its replacement chain, or 0 if none."""
    concept_status = (
        vocabulary["concept"]
        .where("concept_id IS NOT NULL")
        .groupBy(*exprs("concept_id AS node"))
        .agg(
            *exprs(
                "any(standard_concept <=> 'S') AS is_standard",
                "any(invalid_reason IS NOT NULL) AS is_retired",
            )
        )
    )
    concept_status = materialize(concept_status, "standing")
    replacements = nearest_targets(
        _get_relationship_edges(vocabulary, "Concept replaced by"),
        concept_status.where("is_standard"),
    )
    return (
        concept_status.where("is_retired AND NOT is_standard")
        .join(replacements, "node", "left")
        .selectExpr(
            "node AS concept_id", "coalesce(target, 0) AS successor_concept_id", "hops"
        )
    )
