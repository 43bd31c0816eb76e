"""Read FHIR resources from NDJSON lines, Bundles and single-resource files into one DataFrame.

A resource's position is (file_path, pos). Sorting by it gives the load order, which determines id
assignment and which copy of a duplicated resource is kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from secrets import randbits

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, from_json, inline

from chartloom.functions.literals import to_ddl, is_in, stack
from chartloom.functions.references import (
    has_non_null_field,
    reference_form,
    reference_key,
    reference_text,
)
from chartloom.functions.text import (
    UNLIMITED_LENGTH_OPTIONS,
    first_non_empty,
    is_not_blank,
    may_contain_any,
    parse_json_text,
    quote_numbers,
    unquote_numbers,
)
from chartloom.operators.sizes import repartition_if_small
from chartloom.schemas.fhir import ANY_OBJECT
from chartloom.sources.deliveries import Deliveries

LOAD_ORDER = ("file_path", "pos")

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "parse_trouble",
}

# Randomized on every run so that input data cannot spoof it.
_END_SENTINEL = randbits(63)

# Above this many types, prefiltering the text by type name costs more than the parsing it saves.
_MAX_PREFILTERED_TYPES = 5

_REFERENCE_FIELDS = ("subject", "patient", "encounter", "context", "serviceProvider")


def parse_objects(
    rows: DataFrame, column: str, members: Mapping[str, str]
) -> DataFrame:
    """Parse a JSON string column once into a `doc` struct with the fields in `members`.

    `doc` is null unless the text is exactly one JSON object. A field with an unexpected type is null and
    does not affect other fields. Values may be of any length, but text nested about a thousand levels deep,
    or with a field name over 50,000 characters, is treated as invalid JSON.
    """
    # The parser ignores trailing content after a complete value. To detect it, wrap the text in an array
    # followed by a sentinel: trailing content then causes a syntax error or shifts the sentinel's position.
    wrapped_json = expr(
        f"""concat('{{"parsed":[', {column}, ',{{"end_mark":{_END_SENTINEL}}}]}}')"""
    )
    schema = f"parsed array<struct<{to_ddl(members)}, end_mark bigint>>, parse_trouble string"
    is_single_value = f"size(parsed) = 2 AND get(parsed, 1).end_mark = {_END_SENTINEL}L"
    is_object = f"{is_single_value} AND (parse_trouble IS NULL OR json_object_keys({column}) IS NOT NULL)"
    # The generator blocks predicate pushdown, so downstream filters do not parse the JSON again.
    parsed = rows.select(
        "*", inline(array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)))
    )
    return parsed.selectExpr(*rows.columns, f"if({is_object}, parsed[0], NULL) AS doc")


def line_texts(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return (file_path, pos, json) and any `extra_columns` for each non-blank NDJSON line."""
    non_blank_lines = lines.where(is_not_blank("line_text"))
    return non_blank_lines.selectExpr(
        "file_path", "line_no AS pos", "line_text AS json", *extra_columns
    )


def file_texts(files: DataFrame, keep_digits: bool = True) -> DataFrame:
    """Return (file_path, pos, json) with one row per Bundle entry and one row per non-Bundle file.

    Only the top-level Bundle is exploded. An entry without a resource yields no row but still occupies a
    position. Entries lose their whitespace but keep their values, including the exact digits of numbers.
    Jobs that read numbers only as doubles can disable `keep_digits` to save a pass over the text.
    """
    members = {"resourceType": "string", "entry": "array<struct<resource: string>>"}
    # A single non-object entry nulls the typed array, so fall back to parsing each entry separately.
    entries = f"{parse_json_text('sealed', 'entry array<string>')}.entry"
    fallback_resources = f"transform({entries}, entry -> {parse_json_text('entry', 'resource string')}.resource)"
    body = "body"
    bundle_resources = f"coalesce(doc.entry.resource, {fallback_resources})"
    if keep_digits:
        body = quote_numbers(body)
        bundle_resources = (
            f"transform({bundle_resources}, text -> {unquote_numbers('text')})"
        )
    file_resources = f"if(doc.resourceType = 'Bundle', {bundle_resources}, array(body))"
    preprocessed_files = files.selectExpr(
        "file_path", "body", f"explode(array({body})) AS sealed"
    )
    return (
        parse_objects(preprocessed_files, "sealed", members)
        .selectExpr("file_path", f"posexplode({file_resources}) AS (index, json)")
        .where("json IS NOT NULL")
        .selectExpr("file_path", "index + 1L AS pos", "json")
    )


def read_resource_texts(deliveries: Deliveries, keep_digits: bool = True) -> DataFrame:
    """Return (file_path, pos, json) for every delivered resource, regardless of file format."""
    texts = line_texts(deliveries.lines).union(
        file_texts(deliveries.source_files, keep_digits)
    )
    return repartition_if_small(texts, LOAD_ORDER)


def parse_resources(
    texts: DataFrame, members: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse resource JSON, adding `doc` (see `parse_objects`), `resource_type`, `resource_id` and `malformed`."""
    parsed = parse_objects(
        texts, "json", {"resourceType": "string", "id": "string", **(members or {})}
    )
    return parsed.selectExpr(
        "*",
        f"{first_non_empty('doc.resourceType')} AS resource_type",
        f"{first_non_empty('doc.id')} AS resource_id",
        "doc IS NULL AS malformed",
    )


def select_resources(
    texts: DataFrame, types: Sequence[str], members: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse and return resources of the given `types`. With few types, most others are dropped before parsing."""
    if len(types) <= _MAX_PREFILTERED_TYPES:
        texts = texts.where(may_contain_any("json", (f'{name}"' for name in types)))
    return parse_resources(texts, members).where(is_in("resource_type", types))


def extract_reference_keys(texts: DataFrame) -> DataFrame:
    """Return (file_path, pos, field, form, ref_key, is_logical) per patient, visit or care site reference.

    A logical reference identifies its target by business identifier only, so it has no join key.
    """
    reference_schema = f"struct<reference: variant, identifier: {ANY_OBJECT}>"
    stack_rows = [f"'{field}', doc.{field}" for field in _REFERENCE_FIELDS]
    is_logical = f"coalesce(string(link.reference), '') = '' AND {has_non_null_field('link.identifier')}"
    return (
        parse_resources(texts, dict.fromkeys(_REFERENCE_FIELDS, reference_schema))
        .selectExpr(*LOAD_ORDER, stack(stack_rows, "field, link"))
        .where("link IS NOT NULL")
        .selectExpr("*", f"{reference_text('link.reference')} AS pointer")
        .selectExpr(
            *LOAD_ORDER,
            "field",
            f"{reference_form('pointer')} AS form",
            f"{reference_key('pointer')} AS ref_key",
            f"{is_logical} AS is_logical",
        )
    )
