"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. Its result is
checkpointed to Parquet, so losing an executor recomputes at most part of one stage. Every stage except the
last preserves its input columns. Empty input produces empty output at every stage, and texts are read in
full regardless of length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.llm import settings
from chartloom.llm.exact_dedup import drop_exact_duplicates
from chartloom.llm.language import filter_by_language_score, train_language_model
from chartloom.llm.mixing import build_mixed_documents
from chartloom.llm.packing import pack_documents, with_checksums
from chartloom.llm.simhash import drop_near_duplicates
from chartloom.llm.tokenizer import load_tokenizer
from chartloom.runtime.scratch import materialize
from chartloom.sources.database import Database


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have an ambiguous language. A null `lang` is allowed.

    A tie between languages counts as ambiguous. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.where(~settings.is_held_out()))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Fully identical rows are kept once.
    """
    return drop_exact_duplicates(
        docs, settings.normalized_text(), settings.longest_text_first()
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents for the source mix, returning one row per draw with the original id.

    Documents with no words are never sampled. The last document sampled from a source is truncated at the
    word that reaches the source's target. Duplicate rows count as separate documents. Sampling order depends
    on a seeded hash of each row, not on its size or position.
    """
    return build_mixed_documents(docs, settings.MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ids and its position in a sequence of its shard.

    Duplicate documents are packed once per occurrence.
    """
    tokenizer = load_tokenizer(settings.PACKING_TOKENIZER)
    chunks = pack_documents(
        docs, tokenizer, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT_ID
    )
    return with_checksums(chunks)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = Database(spark, sf_dir)["documents"]
    for stage_name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
