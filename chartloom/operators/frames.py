"""Helpers for building DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from chartloom.functions.literals import to_ddl, literal

_COPIES_PER_CHUNK = 100_000


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in `agg` and `groupBy`."""
    return [expr(expression) for expression in expressions]


def with_exprs(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in `schema`, filling missing columns with null."""
    existing_columns = set(rows.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return rows.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame of settings or labels in the JVM, without starting Python workers."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    parsed = from_json(
        lit(json.dumps(records, default=str)), f"array<struct<{to_ddl(schema)}>>"
    )
    df = spark.range(0, 1, 1, 1).select(inline(parsed))
    return df if records else df.limit(0)


def range_filter_sql(values_df: DataFrame, column: str) -> str:
    """Return a SQL predicate that limits `column` to the min/max range of a single-column DataFrame.

    Unlike a join on the values, this predicate is pushed down to the scan and enables file skipping.
    """
    min_value, max_value = (
        values_df.toDF("value").selectExpr("min(value)", "max(value)").first()
    )
    return f"{column} >= {literal(min_value)} AND {column} <= {literal(max_value)}"


def repeat_rows(
    rows: DataFrame, count_col: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row `count_col` times (at least once), numbering the copies from 1 in `copy`.

    Copies are generated in chunks so that a large count does not build a large array. Pass the key of
    `rows` as `spread_by` to also distribute each row's chunks across tasks.
    """
    chunks_df = rows.selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {_COPIES_PER_CHUNK}L)) AS first_copy"
    )
    if spread_by:
        chunks_df = chunks_df.repartition(*spread_by, "first_copy")
    last_copy = f"least({count_col}, first_copy + {_COPIES_PER_CHUNK - 1})"
    return chunks_df.selectExpr(
        "*", f"explode(sequence(first_copy, {last_copy})) AS copy"
    ).drop("first_copy")
