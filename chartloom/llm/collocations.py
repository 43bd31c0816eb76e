"""Collocation mining: find word sequences that occur far more often than the counts of their parts predict.

Frequent phrases are found with the SON algorithm (Savasere, Omiecinski and Navathe, 1995). Each shard is mined
in full, with the support threshold scaled to its share of the data. A globally frequent phrase must be frequent
in at least one shard, so the union of the local results is a complete candidate set. A second pass counts these
candidates in every shard.

With bounded shard sizes, the shard count would soon exceed the support threshold and every phrase would become
a candidate. To avoid this, phrase occurrences (stubs) are first partitioned into bands by their leading bigram,
and each band is mined independently with a few shards. The number of bands grows with the corpus, while the
local support and the number of candidates per task stay constant.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from chartloom.llm import phrase_shards
from chartloom.llm.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    iter_text_slices,
)
from chartloom.llm.hashing import WordBloomFilter
from chartloom.llm.phrase_shards import TokenizedLines, decompress_shard
from chartloom.operators.frames import exprs
from chartloom.operators.joins import lookup
from chartloom.operators.numbering import number_rows
from chartloom.operators.sizes import is_plain_scan
from chartloom.runtime.scratch import materialize

_SHARDS_PER_BAND = 8
_MIN_SHARDS = 2
# Only a very frequent bigram makes a band this large. Its local support would prune almost nothing, so its
# shards skip candidate generation and count every phrase.
_LARGE_BAND_SHARDS = 24
# Approximate size of a word plus its trailing space, used to estimate the number of bands.
_BYTES_PER_WORD = 6
_MAX_BUFFERED_COUNTS = 1_000_000
_TASKS_PER_BAND = 3
# Tasks start their round-robin counters a prime stride apart, which balances both small and large shard counts.
_SHARD_OFFSET_STRIDE = 10_007

_SHARD_KEY = ("task", "lang", "band", "shard")


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining phrases of two to `max_words` words that occur at least `support` times in a language.

    Each shard holds about `shard_stubs` occurrences. This bounds task memory and does not affect the result.
    """

    support: int = 100
    max_words: int = 5
    shard_stubs: int = 400_000

    def __post_init__(self):
        if self.support < 1 or self.max_words < 2 or self.shard_stubs < 1:
            raise ValueError(
                "support and shard_stubs are at least 1, and max_words is at least 2"
            )

    def local_support(self, shard_stubs: int, band_stubs: int) -> int:
        """Return the per-shard threshold that a frequent phrase must reach in at least one shard of its band."""
        return -(-self.support * shard_stubs // band_stubs)


def _split_texts_by_language(
    batches: Batches,
) -> Iterator[tuple[pa.Scalar, TokenizedLines]]:
    """Yield (language, tokenized segments) for slices of a few megabytes of text."""
    for batch in batches:
        by_language = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, texts in zip(
            by_language["lang"], by_language["text_list"], strict=True
        ):
            for text_slice in iter_text_slices(texts.values):
                yield lang, TokenizedLines.of_pieces(
                    texts.values[text_slice].to_pylist()
                )


def _count_words_and_bands(texts: DataFrame, num_bands: int) -> DataFrame:
    """Count the occurrences of each `word` and, in separate rows, the stubs in each `band`, per `lang`."""

    def count_slices(batches: Batches) -> Batches:
        for lang, segments in _split_texts_by_language(batches):
            band_ids, stub_counts = np.unique(
                segments.pairs(num_bands)[1], return_counts=True
            )
            words = segments.vocabulary
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(words) + len(band_ids)),
                    "word": pa.concat_arrays(
                        [words, pa.nulls(len(band_ids), words.type)]
                    ),
                    "band": pa.concat_arrays(
                        [pa.nulls(len(words), pa.int64()), pa.array(band_ids)]
                    ),
                    "count": np.append(np.bincount(segments.ids), stub_counts),
                }
            )

    def pre_aggregate(batches: Batches) -> Batches:
        for buffered in coalesce_batches(count_slices(batches), _MAX_BUFFERED_COUNTS):
            sums = buffered.group_by(
                ["lang", "word", "band"], use_threads=False
            ).aggregate([("count", "sum")])
            yield from sums.to_batches()

    partial_counts = map_batches(
        texts, pre_aggregate, "lang string, word binary, band bigint, count_sum bigint"
    )
    return partial_counts.groupBy("lang", "word", "band").agg(
        *exprs("sum(count_sum) AS count")
    )


def _build_stub_chunks(
    texts: DataFrame, word_filter: WordBloomFilter, num_bands: int, max_words: int
) -> DataFrame:
    """Apply `TokenizedLines.stubs_by_band` to each text slice, adding a round-robin `turn` for shard assignment."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(word_filter)

    def build_chunks(batches: Batches) -> Batches:
        counters = defaultdict(
            lambda: itertools.count(
                TaskContext.get().partitionId() * _SHARD_OFFSET_STRIDE
            )
        )
        for lang, segments in _split_texts_by_language(batches):
            by_band = segments.stubs_by_band(
                max_words, num_bands, broadcast_filter.value
            )
            langs, sequence_ids = (
                pa.repeat(value, len(by_band["band"]))
                for value in (lang, next(counters[lang]))
            )
            yield pa.record_batch({"lang": langs, "turn": sequence_ids, **by_band})

    schema = "lang string, turn bigint, band bigint, pairs bigint, stubs binary, text_bytes int"
    return map_batches(texts, build_chunks, schema)


def _explode_shards(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "explode(sequence(0L, shards - 1)) AS shard")


def _group_by_shard(df: DataFrame, num_bands: int) -> GroupedData:
    """Group rows by shard, assigning shards to tasks round-robin because hashing so few keys would cause skew."""
    num_tasks = max(
        num_bands * _TASKS_PER_BAND, df.sparkSession.sparkContext.defaultParallelism
    )
    assigned = df.selectExpr(
        "*", f"int(pmod(hash(lang) + band + shard * {num_bands}, {num_tasks})) AS task"
    )
    return assigned.repartitionById(num_tasks, "task").groupBy(*_SHARD_KEY)


def _with_shard_columns(table: pa.Table, shard: pa.Table, *names: str) -> pa.Table:
    for name in names:
        table = table.append_column(name, pa.repeat(shard[name][0], len(table)))
    return table


def _find_candidates(shards: GroupedData, config: MiningConfig) -> DataFrame:
    """Return the distinct phrases that are frequent in any shard, with their `lang`, `band` and `shards` count."""

    def mine_shard(shard: pa.Table) -> pa.Table:
        is_large_band = shard["shards"][0].as_py() >= _LARGE_BAND_SHARDS
        stubs = TokenizedLines.parse(
            b"" if is_large_band else b"\n".join(decompress_shard(shard))
        )
        support = config.local_support(
            sum(shard["pairs"].to_pylist()), shard["band_stubs"][0].as_py()
        )
        return _with_shard_columns(
            phrase_shards.mine_frequent_phrases(stubs, support).drop("count"),
            shard,
            "lang",
            "band",
            "shards",
        )

    schema = "phrase binary, lang string, band bigint, shards bigint"
    return shards.applyInArrow(mine_shard, schema).distinct()


def _count_candidates(shards: GroupedData, candidates: GroupedData) -> DataFrame:
    def count_shard(shard: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        stubs = decompress_shard(shard)
        if stubs and shard["shards"][0].as_py() >= _LARGE_BAND_SHARDS:
            return _with_shard_columns(
                phrase_shards.mine_frequent_phrases(
                    TokenizedLines.parse(b"\n".join(stubs)), 1
                ),
                shard,
                "lang",
            )
        return _with_shard_columns(
            phrase_shards.count(stubs, shard_candidates["phrase"].to_pylist()),
            shard or shard_candidates,
            "lang",
        )

    shard_counts = shards.cogroup(candidates).applyInArrow(
        count_shard, "phrase binary, count bigint, lang string"
    )
    return shard_counts.groupBy("lang", "phrase").agg(*exprs("sum(count) AS count"))


def find_frequent_phrases(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (lang, phrase, count) with exact counts for every phrase and word that meets the support threshold.

    Texts are ASCII-lowercased, split into segments at `SEGMENT_DELIMITERS`, and tokenized on spaces and tabs.
    Occurrences may overlap. An extra row per language, with a null phrase, holds its total word count.

    Null text is treated as empty and a null `lang` as 'und'. Long texts are not truncated, and duplicate rows
    are each counted. Ids and other columns are ignored. Empty input returns no rows.
    """
    # A retried task must produce the same chunks, so it must read its rows in a deterministic order.
    stable_docs = (
        docs
        if is_plain_scan(docs)
        else materialize(docs.select("lang", "text"), "texts")
    )
    texts = stable_docs.selectExpr(
        "coalesce(lang, 'und') AS lang", "binary(coalesce(text, '')) AS text"
    )
    estimated_words = (
        texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0] / _BYTES_PER_WORD
    )
    num_bands = max(
        1, math.ceil(estimated_words / (_SHARDS_PER_BAND * config.shard_stubs))
    )

    is_frequent = f"count >= {config.support}"
    counts = _count_words_and_bands(texts, num_bands).groupBy(
        *exprs("lang", f"if({is_frequent}, word, NULL) AS phrase", "band")
    )
    counts = materialize(counts.agg(*exprs("sum(count) AS count")), "census")
    word_counts = counts.where("band IS NULL").drop("band")
    totals = word_counts.groupBy("lang").agg(
        *exprs("NULL AS phrase", "sum(count) AS count")
    )
    num_shards_expr = (
        f"greatest({_MIN_SHARDS}, ceil(count / {config.shard_stubs})) AS shards"
    )
    band_sizes = counts.where("band IS NOT NULL").selectExpr(
        "lang", "band", "count AS band_stubs", num_shards_expr
    )

    frequent_words = word_counts.where("phrase IS NOT NULL")
    chunks = _build_stub_chunks(
        texts,
        WordBloomFilter.of(frequent_words.select("phrase")),
        num_bands,
        config.max_words,
    )
    sized_chunks = lookup(
        chunks,
        materialize(band_sizes, "bands"),
        ["lang", "band"],
        "inner",
        _explode_shards(band_sizes),
    )
    shards = _group_by_shard(
        sized_chunks.selectExpr("*", "turn % shards AS shard"), num_bands
    )
    candidates = _group_by_shard(
        _explode_shards(_find_candidates(shards, config)), num_bands
    )
    result = (
        _count_candidates(shards, candidates)
        .where(is_frequent)
        .union(frequent_words)
        .union(totals)
    )
    return materialize(
        result.selectExpr("lang", "string(phrase) AS phrase", "count"), "phrases"
    )


def score_collocations(phrases: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases from `find_frequent_phrases`.

    Returns (lang, phrase, count, left_count, right_count, words, score). Each two-way split of a phrase is
    scored by its lift: the observed count over the count expected if the parts were independent, computed
    exactly in integer thousandths. The lowest-scoring split is used, with ties going to the leftmost. A phrase
    is dropped if a longer frequent phrase that contains it has at least `subsumption_percent` of its count.
    """
    splits = (
        phrases.where("contains(phrase, ' ')")
        .selectExpr("*", "size(split(phrase, ' ')) AS length")
        .selectExpr("*", "explode(sequence(1, length - 1)) AS cut")
        .selectExpr("*", "explode(array(cut, cut - length)) AS taken")
        .selectExpr("*", "substring_index(phrase, ' ', taken) AS part")
    )
    part_counts = phrases.selectExpr("lang", "phrase AS part", "count AS part_count")
    totals = phrases.where("phrase IS NULL").selectExpr("lang", "count AS words")
    part_count_aggs = exprs(
        "max(part_count) FILTER (WHERE taken > 0) AS left_count",
        "max(part_count) FILTER (WHERE taken < 0) AS right_count",
    )
    with_part_counts = lookup(splits, part_counts, ["lang", "part"], "inner")
    split_counts = with_part_counts.groupBy("lang", "phrase", "count", "cut").agg(
        *part_count_aggs
    )
    numerator = "count::decimal(38) * words * 1000"
    denominator = "left_count::decimal(38) * right_count"
    min_score_expr = f"min(struct(({numerator}) div ({denominator}) AS score, cut, left_count, right_count)) AS weakest"
    with_totals = lookup(
        split_counts,
        materialize(totals, "totals"),
        ["lang"],
        "inner",
        keys_like=phrases,
    )

    # A phrase is never more frequent than its subphrases, so checking one-word extensions is sufficient.
    extensions = splits.where("abs(taken) = length - 1").groupBy(
        *exprs("lang", "part AS phrase")
    )
    return (
        with_totals.groupBy("lang", "phrase", "count", "words")
        .agg(*exprs(min_score_expr))
        .join(
            extensions.agg(*exprs("max(count) AS longer")), ["lang", "phrase"], "left"
        )
        .where(f"longer IS NULL OR 100 * longer < {int(subsumption_percent)} * count")
        .select("*", "weakest.*")
        .select(
            "lang", "phrase", "count", "left_count", "right_count", "words", "score"
        )
    )


def get_top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top `k` per language with their `rank`, by descending score and count, then phrase bytes.

    Ranks come from a single distributed sort, so no task has to sort an entire language.
    """
    numbered = number_rows(
        materialize(collocations, "scored"),
        "position",
        ["lang", "-score", "-count", "phrase"],
    )
    lang_offsets = numbered.groupBy("lang").agg(*exprs("min(position) - 1 AS earlier"))
    ranked = lookup(numbered, lang_offsets, ["lang"], "inner")
    return ranked.selectExpr(*collocations.columns, "position - earlier AS rank").where(
        f"rank <= {int(k)}"
    )
