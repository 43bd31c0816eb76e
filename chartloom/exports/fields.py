"""Field-level profiling of delivered resources, for use before writing or validating a mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.operators.frames import exprs
from chartloom.operators.joins import lookup
from chartloom.operators.json_values import count_values
from chartloom.runtime.scratch import materialize


def profile_fields(resources: DataFrame) -> DataFrame:
    """Per resource type, path and JSON type, count `occurrences`, the `resources` containing it, and their `share`.

    Paths use dot notation and mark array elements with `[]`, as in `code.coding[].system`. String fields
    also get a `distinct_values` count and the most frequent `top_value`, with ties broken by sort order.
    """
    well_formed = resources.where("NOT malformed").selectExpr(
        "coalesce(resource_type, '?') AS kind", "json"
    )
    aggregates = exprs(
        "sum(occurrences) AS occurrences",
        "sum(objects) AS resources",
        "nullif(count(value), 0) AS distinct_values",
        "min(struct(-occurrences, value)).value AS top_value",
    )
    field_stats = materialize(
        count_values(well_formed).groupBy("kind", "path", "json_type").agg(*aggregates),
        "fields",
    )
    totals = field_stats.where("path IS NULL").selectExpr("kind", "resources AS total")
    return lookup(field_stats.where("path IS NOT NULL"), totals, ["kind"]).selectExpr(
        "kind AS resource_type",
        "path",
        "json_type",
        "occurrences",
        "resources",
        "resources / total AS share",
        "distinct_values",
        "top_value",
    )
