"""Expressions for parsing and extracting FHIR references in their various formats."""

from __future__ import annotations

from collections.abc import Sequence

from chartloom.functions.literals import literal, is_in
from chartloom.functions.text import base_name, may_contain_any, parse_json_text, strip

_URN_PREFIXES = ("urn:uuid:", "urn:oid:")


def reference_text(value: str) -> str:
    """Return a `reference` variant as a whitespace-stripped string; null if it is not a string."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN {strip(f'string({value})')} END"


def has_non_null_field(json_object: str) -> str:
    """Check whether a map of variants has at least one non-null value."""
    return f"coalesce(exists(map_values({json_object}), member -> NOT is_variant_null(member)), false)"


def _strip_version(reference: str) -> str:
    return f"substring_index({reference}, '/_history/', 1)"


def reference_form(reference: str) -> str:
    """Classify a reference's format as none, contained, urn, absolute, relative or bare."""
    is_urn = " OR ".join(
        f"startswith({reference}, '{prefix}')" for prefix in _URN_PREFIXES
    )
    return f"""CASE
        WHEN coalesce({reference}, '') = '' THEN 'none'
        WHEN startswith({reference}, '#') THEN 'contained'
        WHEN {is_urn} THEN 'urn'
        WHEN {_strip_version(reference)} RLIKE '^https?://' THEN 'absolute'
        WHEN contains({_strip_version(reference)}, '/') THEN 'relative'
        ELSE 'bare' END"""


def reference_key(reference: str) -> str:
    """Extract the target resource id from a reference in any format; null if there is none.

    A contained resource's id is local to its parent resource, so it cannot be used as a join key.
    """
    urn_clauses = " ".join(
        f"WHEN startswith({reference}, '{prefix}') THEN substr({reference}, {len(prefix) + 1})"
        for prefix in _URN_PREFIXES
    )
    path = f"regexp_replace({_strip_version(reference)}, '^https?://[^/]*', '')"
    return f"""nullif(CASE
        WHEN startswith({reference}, '#') THEN NULL
        {urn_clauses}
        WHEN startswith({reference}, 'http') THEN {base_name(path)}
        ELSE {base_name(_strip_version(reference))} END, '')"""


def extract_nested_references(json: str) -> str:
    """Extract every string field named `reference`, at any depth, from valid JSON.

    Quotes inside JSON strings are escaped, so string contents that resemble a field cannot match. The
    pattern also allows any letter of the field name to be written as a Unicode escape.
    """
    name_pattern = "".join(
        rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in "reference"
    )
    field_pattern = rf'[{{,]\s*+"{name_pattern}"\s*+:\s*+"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    unescaped = parse_json_text("""concat('["', raw, '"]')""", "array<string>") + "[0]"
    return rf"""transform(
        regexp_extract_all({json}, {literal(field_pattern)}), raw -> if(contains(raw, '\\'), {unescaped}, raw))"""


def extract_nested_targets(json: str, resource_types: Sequence[str]) -> str:
    """Extract the `Type/id` of each reference to one of `resource_types` from JSON, keeping duplicates."""
    path = _strip_version("pointer")
    relative_ref = (
        f"if(startswith(pointer, 'http'), substring_index({path}, '/', -2), {path})"
    )
    matches_type = is_in("substring_index(target, '/', 1)", resource_types)
    references = f"if({may_contain_any(json, resource_types)}, {extract_nested_references(json)}, array())"
    return f"""filter(
        transform(filter({references}, pointer -> contains(pointer, '/')), pointer -> {relative_ref}),
        target -> {matches_type})"""
