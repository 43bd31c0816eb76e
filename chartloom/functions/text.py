"""Expressions for strings, paths and JSON text."""

from __future__ import annotations

from collections.abc import Iterable

from chartloom.functions.literals import literal

_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Prefix for quoted numbers, used in both patterns and replacements. FHIR forbids NUL, so real strings cannot collide.
_NUMBER_MARKER = r"\\u0000number\\u0000"

# With the default limits, one long value, such as an attachment, makes the parser reject the whole document.
UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}


def parse_json_text(json: str, schema: str) -> str:
    """Parse JSON with the given schema, without length limits on strings or numbers."""
    options = ", ".join(
        f"'{name}', '{limit}'" for name, limit in UNLIMITED_LENGTH_OPTIONS.items()
    )
    return f"from_json({json}, {literal(schema)}, map({options}))"


def first_non_empty(*columns: str) -> str:
    """Return the first of `columns` that is neither null nor empty."""
    return (
        "CASE "
        + " ".join(f"WHEN {column} <> '' THEN {column}" for column in columns)
        + " END"
    )


def is_not_blank(column: str) -> str:
    """Check whether a line contains non-whitespace. The common case short-circuits on the first character."""
    return rf"(startswith({column}, '{{') OR {column} RLIKE r'\S')"


def strip(column: str) -> str:
    """Remove leading and trailing whitespace; `trim` alone would leave tabs and newlines."""
    return rf"btrim({column}, ' \t\n\r\u000B\u000C')"


def ends_in_digit(column: str) -> str:
    return f"contains('0123456789', substr({column}, -1))"


def parse_integer(column: str, data_type: str) -> str:
    """Parse a string as an integer of `data_type`, or null. A plain cast would accept surrounding whitespace."""
    is_unpadded = f"{column} >= '+' AND {column} < ':' AND {ends_in_digit(column)}"
    return f"CASE WHEN {is_unpadded} THEN try_cast({column} AS {data_type}) END"


def join_words(words: str) -> str:
    """Join the non-empty strings of an array with single spaces; null if there are none."""
    return f"nullif(array_join(array_remove({words}, ''), ' '), '')"


def base_name(path: str) -> str:
    """Return the part of the path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def folder_name(path: str) -> str:
    """Return the path up to and including the last slash."""
    return f"left({path}, length({path}) - length({base_name(path)}))"


def remove_line_breaks(json: str) -> str:
    """Remove line breaks from valid JSON. They occur only between tokens, so the parsed value is unchanged."""
    return rf"replace(replace({json}, '\r', ''), '\n', '')"


def quote_numbers(json: str) -> str:
    """Convert each JSON number to a marker-prefixed string, so that parsers cannot round or reformat it.

    The result is valid JSON if and only if the input is.
    """
    next_number_pattern = rf'\G([^"\d-]*+(?:{_JSON_STRING_PATTERN}[^"\d-]*+)*+)({_JSON_NUMBER_PATTERN})(?!\s*+:)'
    return f"""regexp_replace({json}, {literal(next_number_pattern)}, {literal(f'$1"{_NUMBER_MARKER}$2"')})"""


def unquote_numbers(json: str) -> str:
    """Reverse `quote_numbers` on a whole document or on any value extracted from it."""
    return f"""regexp_replace({json}, {literal(f'"{_NUMBER_MARKER}({_JSON_NUMBER_PATTERN})"')}, '$1')"""


def may_contain_any(json: str, words: Iterable[str]) -> str:
    """Prefilter JSON text: false only if it contains none of `words` and no Unicode-escaped letters."""
    substrings = (*words, "\\u00")
    return (
        "("
        + " OR ".join(
            f"contains({json}, {literal(substring)})" for substring in substrings
        )
        + ")"
    )
