"""Configuration shared by the predefined corpus queries and the corpus pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from chartloom.llm.collocations import MiningConfig
from chartloom.llm.mixing import MixConfig, Source
from chartloom.llm.substring_dedup import WindowConfig
from chartloom.llm.text import text_or_empty, remove_white_space

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

NUM_SHARDS = 16

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

PASSAGE_WINDOW_CONFIG = WindowConfig(words=50)

PHRASE_MINING = MiningConfig(support=100, max_words=5)
PHRASES_PER_LANGUAGE = 2000

QUANTIZATION_STEPS = 256
NUM_COMPONENTS = 4


def _cyclic_source_weights(sources: Sequence[Source]) -> list[int]:
    return list(islice(cycle((5, 2, 1)), len(sources)))


MIX_CONFIG = MixConfig(_cyclic_source_weights, share=1.0, max_epochs=3)


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def normalized_text() -> Column:
    """Return the deduplication key: texts that differ only in whitespace are duplicates."""
    return remove_white_space(text_or_empty())


def longest_text_first() -> Column:
    """Return a sort key that prefers the longest duplicate, since it preserves the most formatting."""
    return -length(text_or_empty())
