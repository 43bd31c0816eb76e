"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from chartloom.llm.chat import (
    PART_TYPE,
    RESERVED_STRINGS,
    format_conversations,
    extract_loss_texts,
    parse_turns,
    with_text_parts,
)
from chartloom.llm.chat_audit import audit_conversations
from chartloom.operators.frames import literal_table
from tests.llm.corpus import with_colliding_columns
from tests.support import make_df, collect_sorted

PLAIN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "parts": f"array<{PART_TYPE}>",
}


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(6)
    fragments = [
        *RESERVED_STRINGS,
        *"<|>/s[]&#;\n🙂\\$",
        "&#60;",
        "&#38;",
        "INST]",
        "assistant",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    chats = [
        [
            (rng.choice(["assistant", make_text()]), [make_text(), make_text()])
            for _ in range(4)
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, turn, role, [{"type": "text", "text": text} for text in texts])
        for conv_id, chat in enumerate(chats)
        for turn, (role, texts) in enumerate(chat)
    ]
    formatted_df = format_conversations(
        literal_table(spark, rng.sample(rows, len(rows)), TYPED_SCHEMA)
    )
    parsed_columns = {
        "turns": parse_turns(col("text")),
        "learned": extract_loss_texts(col("text"), col("loss_spans")),
    }
    results = formatted_df.withColumns(parsed_columns).collect()
    assert len(results) == len(chats)
    for row in results:
        chat = chats[row.conv_id]
        assert row.turns == [(role, "".join(texts)) for role, texts in chat]
        assert row.learned == [
            text for role, texts in chat if role == "assistant" for text in texts
        ]
        assert [
            row.text.count(marker) for marker in ("<s>", "</s>", "<|", "[INST]")
        ] == [1, 4, 4, 0]
        for start, end, byte_start, byte_end in row.loss_spans:
            assert (
                row.text[start:end].encode() == row.text.encode()[byte_start:byte_end]
            )


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Où est <|image_1|>? "},
        {"type": "image", "ref": "a.png", "width": 57, "height": 56},
        {"type": "audio", "ref": "b.wav", "seconds": 2.01},
        {"type": "Document", "ref": "c.pdf", "pages": 3},
    ]
    answer = [
        {"text": "a < b"},
        {"type": "image", "width": -1},
        None,
        {"type": "video", "ref": "d.mp4"},
    ]
    turns_df = literal_table(
        spark,
        [(1, 0, "user", question), (1, 1, "assistant", answer), (1, 2, "x", None)],
        TYPED_SCHEMA,
    )
    row = format_conversations(turns_df).first()
    assert row.text == (
        "<s><|user|>Où est &#60;|image_1&#124;>? <|image_1|><|audio_1|><|document_1|></s>"
        "<|assistant|>a < b<|image_2|><|attachment_1|></s><|x|></s>"
    )
    assert [
        (row.text[part.start : part.end], part.ref, part.tokens)
        for part in row.attachments
    ] == [
        ("<|image_1|>", "a.png", 6),
        ("<|audio_1|>", "b.wav", 51),
        ("<|document_1|>", "c.pdf", 768),
        ("<|image_2|>", None, 1),
        ("<|attachment_1|>", "d.mp4", 1),
    ]
    assert row.attachment_tokens == 827
    assert (
        "".join(row.text[span.start : span.end] for span in row.loss_spans) == "a < b"
    )


def test_null_and_duplicate_turns_are_ordered_deterministically(spark):
    long_text = "so long " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (None, 0, "assistant", long_text)]
    turns_df = with_colliding_columns(
        make_df(spark, PLAIN_SCHEMA, rows),
        ["parts", "segment", "kind", "turn_no", "end"],
    )
    assert collect_sorted(
        format_conversations(with_text_parts(turns_df)), "conv_id", "n_turns", "text"
    ) == [
        (None, 1, f"<s><|assistant|>{long_text}</s>"),
        (1, 5, "<s><|user|>a</s><|user|>a</s><|user|>b</s><||></s><|user|>last</s>"),
    ]
    assert format_conversations(
        with_text_parts(make_df(spark, PLAIN_SCHEMA, []))
    ).isEmpty()


def test_long_conversation_is_segmented_without_python_udfs(spark):
    turns_df = with_text_parts(
        make_df(spark, PLAIN_SCHEMA, [(1, turn, "user", "hi") for turn in range(250)])
    )
    segments_df = format_conversations(turns_df, turns_per_segment=100)
    assert collect_sorted(segments_df, "segment", "n_turns") == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]
    assert "Python" not in segments_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("largest_row", [2**24, 100_000])
def test_audit_matches_source_digests_with_and_without_segmentation(spark, largest_row):
    rng = random.Random(2)
    roles = ["user", "assistant", None]
    rows = [
        (-7, turn, role, "</s>[INST] ok [/INST]") for turn, role in enumerate(roles[:2])
    ]
    for conv_id in [1, 2, 2, *[3] * 900, *[None] * 600]:
        texts = [None, "", "é <s>", "&#60;\n" * rng.randrange(40)]
        rows.append(
            (
                conv_id,
                rng.choice([None, 0, 1, 1, 7]),
                rng.choice(roles),
                rng.choice(texts),
            )
        )

    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = set()
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.add((conv_id, len(turns), digests[0], len(loss_text), digests[1]))

    audit_df = audit_conversations(
        with_text_parts(make_df(spark, PLAIN_SCHEMA, rows)), largest_row
    )
    actual = collect_sorted(audit_df)
    assert len(actual) == len(expected) and {row[:5] for row in actual} == expected
    escaped = "&#60;/s>&#91;INST] ok &#91;/INST]"
    assert actual[1][5] == len(f"<s><|user|>{escaped}</s><|assistant|>{escaped}</s>")
    assert ("Arrow" in audit_df._jdf.queryExecution().executedPlan().toString()) == (
        largest_row == 100_000
    )
    assert audit_conversations(
        with_text_parts(make_df(spark, PLAIN_SCHEMA, []))
    ).isEmpty()
