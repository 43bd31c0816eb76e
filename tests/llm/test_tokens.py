"""Tests that encoding and counting by pre-token exactly match the reference tokenizer libraries."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartloom.llm import queries, settings
from chartloom.llm.token_counts import count_tokens, find_single_token_strings
from chartloom.llm.tokenizer import load_tokenizer
from tests.llm.corpus import documents, make_edge_case_rows, with_colliding_columns
from tests.support import collect_sorted

EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\r\x00\x1c\x85\xa0᠎  　▁'.,|<>_019aAeséß©ǅ́ﬁ日🙂",
    *(
        "the",
        " of",
        "'s",
        "'ll",
        "ing",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x0A>",
        "    ",
        "://",
    ),
]


def load_reference_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"]
)
def test_token_ids_match_reference_encoder_on_edge_cases(name):
    rng = random.Random(3)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 14)))
            for _ in range(8000)
        ),
    ]
    encode = load_reference_encoder(name)
    for batch_slice in (slice(0, 2), slice(0, 4000), slice(3000, None)):
        token_ids, offsets = load_tokenizer(name).encode(pa.array(texts)[batch_slice])
        for text, start, end in zip(
            texts[batch_slice], offsets[:-1], offsets[1:], strict=True
        ):
            assert token_ids[start:end].tolist() == encode(text or ""), repr(text)


def test_fast_path_includes_only_verified_single_token_strings():
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    single_token_strings = set(find_single_token_strings(tokenizer).to_pylist())
    encode = load_reference_encoder("byte_bpe_50k.json")
    assert " the" in single_token_strings and single_token_strings < set(
        tokenizer.vocabulary()
    )
    assert all(
        (len(encode(text)) == 1) == (text in single_token_strings)
        for text in tokenizer.vocabulary()
    )


def test_count_tokens_handles_edge_case_rows(spark):
    encode = load_reference_encoder(settings.COUNTING_TOKENIZER)
    docs_df = with_colliding_columns(documents(spark, make_edge_case_rows()))
    actual = collect_sorted(
        count_tokens(docs_df, load_tokenizer(settings.COUNTING_TOKENIZER)),
        "text",
        "n_tokens",
        "size",
    )
    assert actual == [
        (text, len(encode(text or "")), "own size")
        for text, in collect_sorted(docs_df, "text")
    ]


def test_sample_corpus_token_counts_match_reference_encoder(spark, sample, sample_sql):
    encode = load_reference_encoder(settings.COUNTING_TOKENIZER)
    rows = collect_sorted(
        sample_sql.run("SELECT doc_id, coalesce(text, '') AS text FROM documents")
    )
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows]
    assert collect_sorted(queries.token_counts(spark, sample)) == [
        (*row, row[2] > 4096) for row in counts
    ]
