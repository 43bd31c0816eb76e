"""Apply deduplication decisions without shuffling the text of documents that have no duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, sha2, struct, to_json

from chartloom.operators.joins import split_by_keys
from chartloom.runtime.scratch import materialize


def tie_breaker(docs: DataFrame) -> Column:
    """Return a sort key for rows with the same id and text: all columns except `text`, serialised as JSON."""
    return to_json(struct(*(f"`{name}`" for name in docs.drop("text").columns)))


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents retained by deduplication, given a (doc_id, group_size, kept) decision for every row.

    All columns are preserved. Rows with the same id and text are reduced to the first by `tie_breaker`. An id
    shared by several texts is retained if any of them is kept, so id collisions never lose a text.
    """
    by_id = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.max("group_size").alias("company")
    )
    duplicate_ids = materialize(by_id.where("company > 1"), "contested")
    candidate_docs, unique_docs = split_by_keys(docs, duplicate_ids, ["doc_id"])
    dropped_ids = duplicate_ids.where("NOT kept")
    retained_docs = candidate_docs.join(
        dropped_ids, docs["doc_id"].eqNullSafe(dropped_ids["doc_id"]), "left_anti"
    )
    first_row = min_by(struct("*"), tie_breaker(docs)).alias("row")
    return unique_docs.union(
        retained_docs.groupBy("doc_id", sha2("text", 256))
        .agg(first_row)
        .select("row.*")
    )
