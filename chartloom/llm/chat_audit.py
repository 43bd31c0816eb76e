"""Verify that formatting is lossless by computing counts and digests from the parsed output.

Spark's SHA-256 needs its entire input as a single value. A conversation too large for one row is therefore
formatted and parsed in segments across many tasks, and only its two digests are computed in Python, one segment
at a time. If there are no oversized conversations, only built-in Spark SQL is used.
"""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    format_string,
    length,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.llm.batches import Batches, map_batches
from chartloom.llm.chat import format_conversations, extract_loss_texts, parse_turns
from chartloom.llm.prefix_sums import with_running_totals
from chartloom.runtime.scratch import materialize

_DIGEST_SOURCES = {"turns_sha256": "transcript", "loss_sha256": "learned"}
_COUNT_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_attachments",
    "attachment_tokens",
)
# Estimated in-memory size of a turn, including a fixed overhead that also applies to empty turns.
_TURN_BYTES = "256L + coalesce(octet_length(array_join(parts.text, '')), 0)"


def _parse_formatted(formatted: DataFrame) -> DataFrame:
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn["role"], turn["content"])
    )
    loss_text = array_join(extract_loss_texts(col("text"), col("loss_spans")), "")
    return formatted.withColumns(
        {"turns": parse_turns(col("text")), "learned": loss_text}
    ).select(
        "conv_id",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").cast("binary").alias("transcript"),
        length("learned").cast("long").alias("loss_chars"),
        col("learned").cast("binary").alias("learned"),
        length("text").cast("long").alias("formatted_chars"),
        size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Parse each formatted text and return counts and digests to reconcile with the source.

    `turns_sha256` covers each turn's role and content, each followed by a newline. `loss_sha256` covers all
    text in the loss mask. Returns exactly one row per input row, including duplicates and rows with a null id.
    """
    digests = {source: sha2(source, 256) for source in _DIGEST_SOURCES.values()}
    hashed = _parse_formatted(formatted).drop("segment").withColumns(digests)
    return hashed.withColumnsRenamed(
        {source: name for name, source in _DIGEST_SOURCES.items()}
    )


def _audit_in_segments(
    turns: DataFrame, segment_bytes: int, schema: StructType
) -> DataFrame:
    """Audit in segments, renumbering turns by byte offset so that each segment spans about `segment_bytes`."""
    sort_keys = {
        "conv_id": "conv_id",
        "is_last": "turn IS NULL",
        "turn": "turn",
        "role": "coalesce(role, '')",
    }
    sort_keys["parts"] = "coalesce(parts, array())"
    sized = turns.selectExpr(
        *(f"{expr} AS {name}" for name, expr in sort_keys.items()),
        f"{_TURN_BYTES} size",
    )
    renumbered = with_running_totals(sized, list(sort_keys))[0].withColumn(
        "turn", col("size_before")
    )
    segments = _parse_formatted(
        format_conversations(renumbered, turns_per_segment=segment_bytes)
    )

    def aggregate_segments(batches: Batches) -> Batches:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_segments in groupby(rows, key=lambda row: row["conv_id"]):
            counts, hashers = Counter(), {name: sha256() for name in _DIGEST_SOURCES}
            for segment in conv_segments:
                counts.update({name: segment[name] for name in _COUNT_COLUMNS})
                for name, source in _DIGEST_SOURCES.items():
                    hashers[name].update(segment[source])
            row = {
                "conv_id": conv_id,
                **counts,
                **{name: hasher.hexdigest() for name, hasher in hashers.items()},
            }
            yield pa.RecordBatch.from_pylist([row], to_arrow_schema(schema))

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_batches(sorted_segments, aggregate_segments, schema.toDDL())


def audit_conversations(turns: DataFrame, max_row_bytes: int = 2**24) -> DataFrame:
    """Format conversations of any length with `format_conversations` and audit them as `audit_formatted` does.

    Conversations larger than `max_row_bytes` are processed in segments. Each segment starts with its own `<s>`,
    which counts toward `formatted_chars`. The ids of these conversations are broadcast; there is at most one
    per `max_row_bytes` of input.
    """
    sizes = turns.groupBy(col("conv_id").alias("large_id")).agg(
        F.expr(f"sum({_TURN_BYTES}) AS bytes")
    )
    large_ids = broadcast(
        materialize(sizes.where(f"bytes > {int(max_row_bytes)}"), "large-conversations")
    )
    if large_ids.isEmpty():
        return audit_formatted(format_conversations(turns))
    is_large = turns["conv_id"].eqNullSafe(large_ids["large_id"])
    small_audit = audit_formatted(
        format_conversations(turns.join(large_ids, is_large, "left_anti"))
    )
    large_turns = turns.join(large_ids, is_large, "left_semi")
    return small_audit.union(
        _audit_in_segments(large_turns, max_row_bytes // 64 + 1, small_audit.schema)
    )
