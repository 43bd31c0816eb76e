"""Profile vocabulary contents and describe the concepts used in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from chartloom.operators.frames import exprs


def get_largest_vocabularies(concept: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` vocabularies by concept count, with grand totals across all vocabularies."""
    count_exprs = exprs(
        "count(*) AS concepts", "count_if(standard_concept = 'S') AS standard_concepts"
    )
    totals = concept.agg(*count_exprs).selectExpr(
        "struct(concepts AS all_concepts, standard_concepts AS all_standard)"
    )
    return (
        concept.groupBy("vocabulary_id")
        .agg(*count_exprs)
        .orderBy(desc("concepts"), "vocabulary_id")
        .limit(k)
        .withColumn("totals", totals.scalar())
        .selectExpr(
            "vocabulary_id",
            "row_number() OVER (ORDER BY concepts DESC, vocabulary_id) AS place",
            "concepts",
            "standard_concepts",
            "totals.*",
        )
    )


def describe(df: DataFrame, concept: DataFrame) -> DataFrame:
    """Enrich each `concept_id` with an `in_vocabulary` flag and its name, domain and standard status."""
    concept_details = concept.selectExpr(
        "concept_id",
        "true AS in_vocabulary",
        "concept_name",
        "domain_id",
        "standard_concept",
    )
    return df.join(concept_details, "concept_id", "left").fillna(
        False, ["in_vocabulary"]
    )
