"""Format conversations whose turns consist of typed parts: text, images, audio and documents.

A conversation is rendered as `<s>` followed by `<|role|>content</s>` for each turn. A visitor flattens each
turn's parts: text is escaped, and an attachment becomes a numbered placeholder such as `<|image_2|>`, with its
reference and expanded token count recorded alongside the text. Uses only built-in Spark SQL and one shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    greatest,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

PART_TYPE = "struct<type:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>"

BEGIN = "<s>"
END_OF_TURN = "</s>"
OPEN = "<|"
CLOSE = "|>"
# Strings that must be escaped in content: the escape prefix, this template's delimiters, and the instruction
# markers that many tokenizers treat as special tokens.
RESERVED_STRINGS = ("&#", BEGIN, END_OF_TURN, OPEN, CLOSE, "[INST]", "[/INST]")
_ESCAPES = {first_char: f"&#{ord(first_char)};" for first_char, *_ in RESERVED_STRINGS}


def escape(text: Column) -> Column:
    """Replace the first character of each reserved string with a numeric entity, leaving other text unchanged.

    A partial reserved string at the end of the text is also escaped, because the next part could complete it.
    """
    for first_char, entity in _ESCAPES.items():
        suffixes = [
            reserved[1:] for reserved in RESERVED_STRINGS if reserved[0] == first_char
        ]
        partials = {
            re.escape(suffix[:length]) + r"\z"
            for suffix in suffixes
            for length in range(len(suffix))
        }
        lookahead = "|".join([*map(re.escape, suffixes), *sorted(partials)])
        text = regexp_replace(text, f"{re.escape(first_char)}(?={lookahead})", entity)
    return text


def unescape(text: Column) -> Column:
    for first_char, entity in reversed(_ESCAPES.items()):
        text = replace(text, lit(entity), lit(first_char))
    return text


@dataclass(frozen=True)
class PartVisitor:
    """Converts a part to (kind, text, ref, tokens). Subclass it to customize token counts or markup for a model.

    A null, non-positive or NaN size counts as one patch, one token or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        kind = coalesce(lower(part["type"]), lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_fragment("text", text=escape(coalesce(part["text"], lit(""))))

    def visit_image(self, part: Column) -> Column:
        x_patches, y_patches = (
            _ceil_to_positive(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _make_fragment("image", ref=part["ref"], tokens=x_patches * y_patches)

    def visit_audio(self, part: Column) -> Column:
        frames = _ceil_to_positive(part["seconds"] * self.tokens_per_second)
        return _make_fragment("audio", ref=part["ref"], tokens=frames)

    def visit_document(self, part: Column) -> Column:
        return _make_fragment(
            "document",
            ref=part["ref"],
            tokens=_ceil_to_positive(part["pages"]) * self.tokens_per_page,
        )

    def visit_unknown(self, part: Column) -> Column:
        return _make_fragment("attachment", ref=part["ref"], tokens=lit(1))


def _ceil_to_positive(value: Column) -> Column:
    return greatest(ceil(value).try_cast("int"), lit(1)).cast("long")


def _make_fragment(
    kind: str,
    text: Column | None = None,
    ref: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """Build an output fragment. A fragment without `text` is an attachment, whose placeholder is added later."""
    return struct(
        lit(kind).alias("kind"),
        lit(text).cast("string").alias("text"),
        lit(ref).cast("string").alias("ref"),
        lit(tokens).cast("long").alias("tokens"),
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each plain turn's `text` as a single text part."""
    null_fields = [lit(None)] * 5
    return turns.withColumn(
        "parts", array(struct(lit("text"), "text", *null_fields).cast(PART_TYPE))
    )


def _build_fragments(
    turns: DataFrame, visitor: PartVisitor, segment: Column
) -> DataFrame:
    """Return one row per delimiter, text part and placeholder, with its output offsets in code points and bytes."""
    normalized = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("parts", array()).alias("parts"),
    )
    conv_window = Window.partitionBy("conv_id", "segment")
    turn_window = conv_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    running_window = conv_window.orderBy("turn_no", "piece_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    kind_window = Window.partitionBy("conv_id", "segment", "kind").orderBy(
        "turn_no", "piece_no"
    )

    begin = when(col("turn_no") == 1, BEGIN).otherwise("")
    header = _make_fragment(
        "mark", concat(begin, lit(OPEN), escape(col("role")), lit(CLOSE))
    )
    footer = _make_fragment("mark", lit(END_OF_TURN))
    fragments = concat(array(header), transform("parts", visitor.visit), array(footer))
    placeholder = format_string(
        f"{OPEN}%s_%d{CLOSE}", "kind", row_number().over(kind_window)
    )
    return (
        normalized.withColumn("turn_no", row_number().over(turn_window))
        .select(
            "conv_id",
            "segment",
            "turn_no",
            "role",
            posexplode(fragments).alias("piece_no", "piece"),
        )
        .select("conv_id", "segment", "turn_no", "role", "piece_no", "piece.*")
        .withColumn("text", coalesce("text", placeholder))
        .withColumn("end", F.sum(F.length("text")).over(running_window))
        .withColumn("byte_end", F.sum(octet_length("text")).over(running_window))
        .selectExpr(
            "*",
            "end - length(text) AS start",
            "byte_end - octet_length(text) AS byte_start",
        )
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    loss_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, parts) rows, with parts of `PART_TYPE`, into one row per conversation.

    The output has `text`, `n_turns`, `loss_spans` (zero-based, end-exclusive offsets of the text parts of
    `loss_role`, in code points and UTF-8 bytes), `attachments` (start, end, kind, ref and tokens of each
    placeholder, in order) and `attachment_tokens`. If a conversation may be too large for one row, set
    `turns_per_segment`: each range of that many turn numbers then becomes a `segment` with its own row.

    Turns are ordered by number (nulls last), then by role and content. Duplicate rows are kept as repeated
    turns. A null role, text or parts array is treated as empty, and a part with no type as text. Turns with a
    null `conv_id` form one conversation. Text is never truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    segment = (
        floor(col("turn") / turns_per_segment)
        if turns_per_segment
        else lit(0).cast("long")
    )
    fragments = _build_fragments(turns, visitor or PartVisitor(), segment)

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(
            collect_list(when(condition, struct("start", "end", *fields)))
        )

    is_loss_text = (col("role") == loss_role) & (col("kind") == "text")
    return fragments.groupBy("conv_id", "segment").agg(
        array_join(collect_sorted(lit(True), "text")["text"], "").alias("text"),
        F.max("turn_no").cast("long").alias("n_turns"),
        collect_sorted(is_loss_text, "byte_start", "byte_end").alias("loss_spans"),
        collect_sorted(col("tokens").isNotNull(), "kind", "ref", "tokens").alias(
            "attachments"
        ),
        coalesce(F.sum("tokens"), lit(0)).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an unescaped (role, content) struct per turn. Placeholders are left unchanged."""

    def parse_turn(turn: Column) -> Column:
        fields = split(split(turn, re.escape(OPEN), 2)[1], re.escape(CLOSE), 2)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("content")
        )

    return transform(array_remove(split(text, re.escape(END_OF_TURN)), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["byte_start"] + 1
            length = span["byte_end"] - span["byte_start"]
            return unescape(
                substr(text_bytes, start.cast("int"), length.cast("int")).cast("string")
            )

        return transform(loss_spans, extract_span)

    # Bind the bytes to a lambda argument so the text is cast once rather than once per span.
    return transform(array(text.cast("binary")), extract_spans)[0]
