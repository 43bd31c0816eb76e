"""Concept mapping coverage of a CDM. Unmapped rows (concept 0) are valid, but studies cannot use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.ratios import percent
from chartloom.operators.frames import exprs, literal_table, union_all
from chartloom.quality.checks import COMPLETENESS, Check, measure
from chartloom.quality.common import concept_fields, unmapped
from chartloom.schemas.cdm import (
    CONDITION,
    DRUG,
    EVENT_TABLES,
    MEASUREMENT,
    OBSERVATION,
    PROCEDURE,
    VISIT,
)
from chartloom.sources.database import Tables

# Select expressions for each table's main concept and source value. Derived tables have no source value.
_MAIN_CONCEPT_COLUMNS = {
    "person": (
        "gender_concept_id AS concept_id",
        "gender_source_value AS source_value",
    ),
    **{
        t.name: (f"{t.concept} AS concept_id", f"{t.source_value} AS source_value")
        for t in EVENT_TABLES
    },
    **dict.fromkeys(("observation_period", "drug_era", "condition_era"), ()),
}


def unmapped_rates(spark: SparkSession, cdm: Tables) -> DataFrame:
    """Return (field, unmapped, total, pct) for the concept fields that studies rely on."""
    fields = concept_fields(
        (CONDITION, MEASUREMENT, OBSERVATION, DRUG, VISIT, PROCEDURE)
    )
    checks = [
        Check("unmapped", COMPLETENESS, (unmapped(*field),), ".".join(field))
        for field in fields
    ]
    return measure(spark, cdm, checks).selectExpr(
        "field",
        "violating AS unmapped",
        "total",
        f"{percent('violating', 'total')} AS pct",
    )


def profile_concept_mapping(spark: SparkSession, cdm: Tables) -> DataFrame:
    """Count rows, unmapped rows and distinct source values per table, including empty tables."""
    table_names_df = literal_table(
        spark, zip(_MAIN_CONCEPT_COLUMNS), {"cdm_table": "string"}
    )
    table_dfs = (
        cdm[table_name].selectExpr(
            f"'{table_name}' AS cdm_table", "person_id", *columns
        )
        for table_name, columns in _MAIN_CONCEPT_COLUMNS.items()
    )
    aggregates = exprs(
        "count(person_id) AS n_rows",
        "count_if(concept_id = 0) AS unmapped",
        "count(DISTINCT source_value) AS source_values",
    )
    return union_all([table_names_df, *table_dfs]).groupBy("cdm_table").agg(*aggregates)
