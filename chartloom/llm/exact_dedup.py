"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Only hashes are shuffled for the full corpus. Text is shuffled only for documents that share a hash, and only
after map-side aggregation, so even a text that makes up a third of the corpus is shuffled once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, struct

from chartloom.llm.selection import apply_dedup_decisions
from chartloom.operators.frames import exprs
from chartloom.operators.joins import lookup, split_by_keys
from chartloom.runtime.scratch import materialize


def find_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    priority: Column | None = None,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, content_sha256) for every row of `docs`.

    Rows are duplicates if their `content` (the text or a normalized form of it) is byte-identical. Each group
    keeps the row with the lowest `priority`, breaking ties by smallest id. The hash is the first `hash_bytes`
    bytes of the SHA-256; its width affects performance but never the result.

    Null content is treated as empty, and texts of any length are compared in full. Null ids sort last. Fully
    repeated rows are each reported and counted. Other columns are ignored, and empty input returns no rows.
    """
    priority_cols = [] if priority is None else [priority.alias("priority")]
    rank = struct(*priority_cols, isnull("doc_id").alias("is_nameless"), "doc_id")
    content_bytes = coalesce(content, lit("")).cast("binary")

    def hash_content(df: DataFrame) -> DataFrame:
        return (
            df.select("doc_id", rank.alias("rank"), content_bytes.alias("content"))
            .selectExpr("*", "unhex(sha2(content, 256)) AS sha256")
            .selectExpr("*", f"substr(sha256, 1, {hash_bytes}) AS hash")
        )

    digests = materialize(
        hash_content(docs).select("doc_id", "sha256", "hash"), "digests"
    )
    duplicate_hashes = digests.groupBy("hash").count().where("count > 1").select("hash")
    candidates, _ = split_by_keys(
        docs, lookup(digests, duplicate_hashes, ["hash"], "left_semi"), ["doc_id"]
    )
    keep_id = "if(group_size IS NULL, doc_id, best.doc_id)"
    return _with_duplicate_groups(digests, hash_content(candidates)).selectExpr(
        "doc_id",
        f"{keep_id} AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        f"doc_id <=> {keep_id} AS kept",
        "lower(hex(sha256)) AS content_sha256",
    )


def _group_by_content(texts: DataFrame) -> DataFrame:
    return texts.groupBy("hash", "content").agg(
        *exprs("min(rank) AS best", "count(*) AS group_size")
    )


def _with_duplicate_groups(digests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the `best` rank and `group_size` of each digest's duplicate group, or nulls if its hash is unique.

    The hash is used as the join key where byte comparison confirms that it maps to a single content value.
    Documents with a hash collision are joined to their group on the content bytes as well.
    """
    groups = materialize(_group_by_content(candidates).drop("content"), "copies")
    collisions = materialize(
        groups.groupBy("hash").count().where("count > 1").select("hash"), "collisions"
    )
    if collisions.isEmpty():
        return lookup(digests, groups, ["hash"])
    by_hash = lookup(
        lookup(digests, collisions, ["hash"], "left_anti"), groups, ["hash"]
    )
    colliding_docs = lookup(candidates, collisions, ["hash"], "left_semi")
    by_content = lookup(
        colliding_docs, _group_by_content(colliding_docs), ["hash", "content"]
    )
    return by_hash.union(by_content.select(*by_hash.columns))


def drop_exact_duplicates(
    docs: DataFrame, content: Column | str = "text", priority: Column | None = None
) -> DataFrame:
    """Return the rows that `find_duplicates` keeps, with all columns. Fully repeated rows are returned once."""
    return apply_dedup_decisions(docs, find_duplicates(docs, content, priority))
