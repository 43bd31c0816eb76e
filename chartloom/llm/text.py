"""Whitespace and word-splitting helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_count,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacements run on raw bytes, several times faster than a regex."""
    for character in WHITE_SPACE:
        text = replace(text, lit(character), lit(""))
    return text


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(f"[^{WHITE_SPACE}]+")).cast("long")


def first_words(text: Column, num_words: Column) -> Column:
    """Return the prefix of `text` containing its first `num_words` words."""
    pattern = format_string(
        f"^(?:[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++){{%d}}+", num_words
    )
    return regexp_substr(text, pattern)


def normalize_white_space(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(
        regexp_replace(text, f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.strip(' ')}]", " ")
    )


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    byte_values = np.frombuffer(text, np.uint8)
    is_space = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True, append=True))
    return boundaries[::2], boundaries[1::2]
