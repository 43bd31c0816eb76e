"""Line-based Bundle format: one line per entry, the first prefixed with the Bundle header, then a closing line."""

from __future__ import annotations

from chartloom.functions.literals import literal
from chartloom.functions.text import remove_line_breaks

_BUNDLE_PREFIX = literal('{"resourceType":"Bundle","type":"collection","entry":[')
_RESOURCE_PREFIX = literal('"resource":')

CLOSING_LINE = literal("]}")


def format_entry_line(is_first: str, full_url: str, resource: str) -> str:
    """Serialize an entry as a single line, omitting `full_url` if it is null."""
    url_field = f"'\"fullUrl\":' || btrim(to_json(array({full_url})), '[]') || ','"
    return f"""concat(
        if({is_first}, {_BUNDLE_PREFIX}, ','), '{{', if({full_url} IS NULL, '', {url_field}),
        {_RESOURCE_PREFIX}, {remove_line_breaks(resource)}, '}}')"""


def is_bundle_start(line: str) -> str:
    return f"startswith({line}, {_BUNDLE_PREFIX})"


def is_bundle_line(line: str) -> str:
    return f"({is_bundle_start(line)} OR startswith({line}, ',') OR {line} = {CLOSING_LINE})"


def extract_entry_json(line: str) -> str:
    """Extract the entry JSON from a line, which must contain an entry."""
    return (
        f"substr({line}, if({is_bundle_start(line)}, length({_BUNDLE_PREFIX}), 1) + 1)"
    )


def extract_resource_json(line: str) -> str:
    """Extract the resource JSON from a line verbatim; empty for a closing line."""
    start = f"instr({line}, {_RESOURCE_PREFIX}) + length({_RESOURCE_PREFIX})"
    return f"substr({line}, {start}, length({line}) - ({start}))"
