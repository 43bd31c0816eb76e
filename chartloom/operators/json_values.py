"""Count the values in JSON objects by path, without a known schema.

Objects are split into their members, most of which repeat (codes, categories, references). Each distinct
member is parsed once as a variant and traversed level by level within its row, so no shuffle by object is needed.

Variants do not support duplicate member names or strings of many megabytes. Such objects fall back to a Python
traversal with the same semantics. Python workers start only if this fallback is needed.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from chartloom.operators.frames import exprs
from chartloom.runtime.scratch import materialize
from chartloom.runtime.workers import ship_library

_VALUE_COLUMNS = ("kind", "path", "json_type", "value")
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(_VALUE_COLUMNS, pa.string())
    | dict.fromkeys(("occurrences", "objects"), pa.int64())
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}


def _node_sql(path: str, variant: str) -> str:
    """Return SQL for a node struct: a value, its path, and its `members` (object) or `elements` (array)."""
    return f"""struct(
        {path} AS path,
        {variant} AS content,
        try_cast({variant} AS map<string, variant>) AS members,
        try_cast({variant} AS array<variant>) AS elements)"""


_CHILDREN_SQL = f"""flatten(transform(walk.nodes, node -> coalesce(
    transform(map_entries(node.members), m -> {_node_sql("concat_ws('.', node.path, m.key)", "m.value")}),
    transform(node.elements, element -> {_node_sql("node.path || '[]'", "element")}),
    array())))"""

# A field is encoded as the first letter of its type plus its path, since strings are cheaper to compare than structs.
_FIELD_VALUES_TYPE = "array<struct<field: string, value: string>>"
_TYPE_CODE_SQL = """CASE
    WHEN node.members IS NOT NULL THEN 'o'
    WHEN node.elements IS NOT NULL THEN 'a'
    WHEN schema_of_variant(node.content) = 'STRING' THEN 's'
    WHEN schema_of_variant(node.content) = 'BOOLEAN' THEN 'b'
    WHEN NOT is_variant_null(node.content) THEN 'n' END"""
_FIELDS_SQL = f"""transform(
    filter(
        transform(walk.nodes, node -> struct({_TYPE_CODE_SQL} || node.path AS field, node.content)),
        typed -> typed.field IS NOT NULL),
    typed -> struct(typed.field, if(startswith(typed.field, 's'), string(typed.content), NULL) AS value))"""


def _distinct_members(json_df: DataFrame) -> DataFrame:
    """Return (kind, json, copies) with each distinct member as its own object. Null `json` rows count the root objects.

    An object is not split if it cannot be parsed as a variant, if a name such as `a.b` could give two members
    the same path, or if a number that overflows a double may have been serialized as `Infinity`.
    """
    split_members_sql = "transform(map_entries(members), member -> to_json(map(member.key, member.value))) AS apart"
    has_plain_names = r"NOT array_join(map_keys(members), '') RLIKE r'[.\[]'"
    fragments_sql = f"if({has_plain_names} AND NOT contains(array_join(apart, ''), 'Infinity'), apart, array(json))"
    return (
        json_df.selectExpr("kind", "make_valid_utf8(json) AS json")
        .selectExpr(
            "*", "CAST(try_parse_json(json) AS map<string, variant>) AS members"
        )
        .selectExpr("*", split_members_sql)
        .selectExpr("kind", f"explode(concat({fragments_sql}, array(NULL))) AS json")
        .groupBy("kind", "json")
        .agg(*exprs("count(*) AS copies"))
    )


def _count_variant_values(members_df: DataFrame) -> DataFrame:
    """Compute the `count_values` counts using variants. Unparseable text is returned in `value` with a null type."""
    max_depth = "octet_length(json) - octet_length(replace(replace(json, '{'), '['))"
    initial_state = f"struct(array({_node_sql('string(NULL)', 'root')}) AS nodes, CAST(array() AS {_FIELD_VALUES_TYPE}) AS found)"
    next_state = f"if(size(walk.nodes) = 0, walk, struct({_CHILDREN_SQL} nodes, concat(walk.found, {_FIELDS_SQL}) found))"
    field_values = f"aggregate(sequence(0, {max_depth}), {initial_state}, (walk, level) -> {next_state}, walk -> walk.found)"

    distinct_fields = "transform(array_distinct(found.field), field -> struct(field, string(NULL) AS value))"
    entries = f"coalesce(concat(found, {distinct_fields}), array(struct(string(NULL) AS field, json AS value)))"
    aggregates = (
        "sum(if(place >= n, 0, copies)) AS occurrences",
        "sum(if(place < n, 0, copies)) AS objects",
    )
    type_cases = " ".join(
        f"WHEN '{name[0]}' THEN '{name}'" for name in _JSON_TYPES.values()
    )
    json_type = f"CASE left(field, 1) {type_cases} ELSE if(value IS NULL, 'object', NULL) END AS json_type"
    return (
        members_df.selectExpr("*", "try_parse_json(json) AS root")
        .selectExpr(
            *members_df.columns, f"if(root IS NULL, NULL, {field_values}) AS found"
        )
        .selectExpr(
            "kind",
            "copies",
            "array_size(found) AS n",
            f"posexplode({entries}) AS (place, entry)",
        )
        .groupBy("kind", "entry.field", "entry.value")
        .agg(*exprs(*aggregates))
        .selectExpr(
            "kind",
            "substr(field, 2) AS path",
            json_type,
            "value",
            "occurrences",
            "objects",
        )
    )


def _walk_json(root: dict) -> Iterator[tuple[str, str, str | None]]:
    """Yield (path, JSON type, string value or None) for every non-null value nested in an object."""
    stack = list(root.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += ((f"{path}.{name}", child) for name, child in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", child) for child in value)
        if value is not None:
            yield path, _JSON_TYPES[type(value)], (
                value if isinstance(value, str) else None
            )


def _count_text_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count values in (kind, text, copies) batches. Each object is counted once per field, on the first value seen."""
    for batch in batches:
        occurrence_counts, object_counts = Counter(), Counter()
        for kind, text, copies in zip(*batch.to_pydict().values(), strict=True):
            first_key_by_field = {}
            for path, json_type, value in _walk_json(json.loads(text, parse_int=float)):
                key = (kind, path, json_type, value)
                occurrence_counts[key] += copies
                first_key_by_field.setdefault((path, json_type), key)
            object_counts.update(dict.fromkeys(first_key_by_field.values(), copies))
        rows = [
            (
                *(part and part.encode(errors="replace") for part in key),
                count,
                object_counts[key],
            )
            for key, count in occurrence_counts.items()
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_COUNTS_SCHEMA))
        )


def count_values(json_df: DataFrame) -> DataFrame:
    """Return (kind, path, json_type, value, occurrences, objects) for JSON objects given as (kind, json).

    Paths join member names with dots and mark array elements with `[]`; the root object has a null path. Only
    strings have a `value`. Nulls are skipped, and the last of any duplicate member names wins. `objects` is
    only meaningful when summed by path and type, giving the number of objects that contain that field. Some
    rows exist only to carry this count.
    """
    counts_df = materialize(
        _count_variant_values(_distinct_members(json_df)), "json-values"
    )
    unparsed_df = counts_df.where("json_type IS NULL").select(
        "kind", "value", "objects"
    )
    if unparsed_df.isEmpty():
        return counts_df
    ship_library(json_df.sparkSession)
    fallback_counts_df = unparsed_df.mapInArrow(
        _count_text_values, from_arrow_schema(_COUNTS_SCHEMA)
    )
    aggregates = exprs("sum(occurrences) AS occurrences", "sum(objects) AS objects")
    return (
        counts_df.where("json_type IS NOT NULL")
        .union(fallback_counts_df)
        .groupBy(*_VALUE_COLUMNS)
        .agg(*aggregates)
    )
