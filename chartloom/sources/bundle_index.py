"""Index the byte offsets of the resources in a JSON file, decoding only one resource at a time."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

_READ_BYTES = 2**20
# A value that ends or fails to parse this close to the end of the buffer may be truncated.
_MAX_TOKEN_LENGTH = 16
_WHITESPACE = re.compile(r"[ \t\n\r]*")


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a number")


_DECODER = json.JSONDecoder(
    parse_int=str, parse_float=str, parse_constant=_reject_json_constant
)

# An entry's 1-based position in its Bundle, and the start and exclusive end byte offsets of its resource.
ResourceSpan = tuple[int, int, int]


class ResourceChunk(NamedTuple):
    """A group of consecutive resources. Only the chunks from a file's last `attempt` are valid."""

    attempt: int
    places: list[ResourceSpan]
    fault: str = ""


class _JsonCursor:
    """A streaming parser for the outer levels of a JSON document that delegates values to the standard decoder.

    Bytes are decoded as Latin-1 so that character offsets equal byte offsets.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._text, self._at, self._dropped = "", 0, 0

    @property
    def offset(self) -> int:
        return self._dropped + self._at

    def _read_on(self) -> bool:
        data = self._file.read(max(_READ_BYTES, len(self._text) - self._at))
        if data:
            self._text = self._text[self._at :] + data.decode("latin-1")
            self._at, self._dropped = 0, self.offset
        return bool(data)

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def _take(self, *expected: str) -> str:
        char = self.peek()
        if char not in expected:
            raise ValueError(f"expected one of {expected}")
        self._at += 1
        return char

    def value(self) -> object:
        self.peek()
        while True:
            try:
                value, end = _DECODER.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                may_be_truncated = (
                    error.pos + _MAX_TOKEN_LENGTH > len(self._text)
                    or "Unterminated" in error.msg
                )
                if not (may_be_truncated and self._read_on()):
                    raise
            else:
                if end + _MAX_TOKEN_LENGTH <= len(self._text) or not self._read_on():
                    self._at = end
                    return value

    def items(self, opening: str = "[", closing: str = "]") -> Iterator[int]:
        """Yield the 1-based position of each array element. The caller must consume the element."""
        self._take(opening)
        if self.peek() == closing:
            self._take(closing)
            return
        for position in count(1):
            yield position
            if self._take(",", closing) == closing:
                return

    def members(self) -> Iterator[str]:
        """Yield the name of each object member with the cursor at its value, which the caller must consume."""
        for _ in self.items("{", "}"):
            if self.peek() != '"':
                raise ValueError("expected a name")
            name = self.value()
            self._take(":")
            self.peek()
            yield name


def _iter_entry_spans(cursor: _JsonCursor) -> Iterator[ResourceSpan]:
    if cursor.peek() != "[":
        cursor.value()
        return
    for position in cursor.items():
        if cursor.peek() != "{":
            cursor.value()
            continue
        span = None
        for name in cursor.members():
            start = cursor.offset
            is_null = cursor.value() is None
            if name == "resource":
                span = None if is_null else (position, start, cursor.offset)
        if span:
            yield span


def index_resources(file: BinaryIO, chunk_bytes: int) -> Iterator[ResourceChunk]:
    """Yield a Bundle's resource spans, one whole-file span for any other JSON object, or a parse error.

    Which case applies is only known at EOF, and a later `entry` member overrides an earlier one. Spans are
    therefore yielded as they are found, and a higher attempt number supersedes all earlier chunks.
    """
    cursor = _JsonCursor(file)
    resource_type = None
    attempt = 0
    spans = []
    try:
        for name in cursor.members():
            if name == "entry":
                attempt, spans = attempt + 1, []
                for span in _iter_entry_spans(cursor):
                    if spans and span[2] - spans[0][1] > chunk_bytes:
                        yield ResourceChunk(attempt, spans)
                        spans = []
                    spans.append(span)
            elif name == "resourceType":
                resource_type = cursor.value()
            else:
                cursor.value()
        if cursor.peek():
            raise ValueError("expected the end")
    except (ValueError, RecursionError):
        yield ResourceChunk(
            attempt + 1,
            [],
            f"not a JSON object: unreadable from byte {cursor.offset} on",
        )
    else:
        whole_file = ResourceChunk(attempt + 1, [(1, 0, cursor.offset)])
        yield ResourceChunk(attempt, spans) if resource_type == "Bundle" else whole_file
