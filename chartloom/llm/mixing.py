"""Mix sources to target weights, producing shards that each resemble a random sample of the whole mix.

1. Each source gets a target word count, capped at `max_epochs` passes over the source.
2. Its documents are shuffled with a seed, repeated until they reach the target, and split into blocks.
3. A binary tree recursively bisects the shard range. At each node, one multivariate hypergeometric sample
   splits the sources' blocks between the halves, so quotas sum exactly and shards are equally sized.
4. Each shard takes its own slice of a permutation of every source's blocks, then shuffles its contents.

A node's sample depends only on the seed and its range, so each shard traverses the tree independently.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, min_by, struct, when, xxhash64

from chartloom.llm.batches import Batches, map_batches
from chartloom.llm.prefix_sums import with_running_totals
from chartloom.llm.selection import tie_breaker
from chartloom.llm.text import first_words, text_or_empty, word_count
from chartloom.operators.frames import exprs, literal_table
from chartloom.runtime.scratch import materialize

Source = str | None
# Weights by source, or a function that returns them given the sources sorted by code point, nulls last.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# One row per source is collected and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 200_000
# NumPy's hypergeometric sampler needs a population under one billion, so very large mixes use larger blocks.
_MAX_BLOCKS = 2**29
_FEWEST_SHARDS, _WORDS_PER_SHARD = 4, 2**25
# A shard is split across multiple write tasks only if each task gets at least this many words.
_WORDS_PER_SHARD_FILE = 2**20

_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
_PLAN_COLUMNS = {
    "source_no": "int",
    "source": "string",
    "source_size": "bigint",
    "source_start": "bigint",
    "target": "double",
    "quota": "bigint",
    "blocks": "bigint",
    "stride": "bigint",
    "shift": "bigint",
}


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, split into `shards` in blocks of `block_words`.

    The default is one shard per 32 million words, with a minimum of four.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    shards: int | None = None
    block_words: int = 8192
    seed: int = 0

    def weights_of(self, sources: Sequence[Source]) -> Sequence[float]:
        if callable(self.weights):
            return self.weights(sources)
        return [self.weights.get(source, 0) for source in sources]


@dataclass(frozen=True)
class MixResult:
    """A mix of `words` words across `shards` shards.

    `documents` has one row per input row, and `draws` has one row per document span within a block.
    """

    documents: DataFrame
    draws: DataFrame
    words: int
    shards: int

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source, times, draws) for every document.

        `draws` lists the (shard, position, block, first_word, words) spans whose word counts sum to `taken`.
        """
        draws_sql = "sort_array(collect_list(struct(shard, position, block, first_word, words))) AS draws"
        aggs = exprs(
            "sum(words) AS taken", "count_if(first_word = 0) AS times", draws_sql
        )
        return self.documents.join(
            self.draws.groupBy("row_no").agg(*aggs), "row_no", "left"
        ).selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(times, 0) AS times",
            "coalesce(draws, array()) AS draws",
        )


def compute_capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    budget: Fraction | int,
    max_epochs: int,
) -> list[Fraction]:
    """Allocate `budget` by weight, capping each source at `max_epochs` passes and redistributing the excess."""
    active_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(active_weights.values())
    targets = [Fraction(0)] * len(sizes)
    # Sources hit their cap in this order, so each one's share of the remaining budget is final.
    for i in sorted(active_weights, key=lambda i: sizes[i] / active_weights[i]):
        targets[i] = min(
            budget * active_weights[i] / remaining_weight,
            Fraction(max_epochs * sizes[i]),
        )
        budget = budget - targets[i]
        remaining_weight = remaining_weight - active_weights[i]
    return targets


def compute_shard_quota(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of blocks per source assigned to earlier shards, and the number assigned to `shard`."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def _key() -> Column:
    """Build a join key that identifies a document even if its id is null or shared with another text."""
    # Match the type the key has once materialized, so joins on it need no cast and thus no extra shuffle.
    return struct("doc_id", xxhash64("source", "text")).cast(_KEY_TYPE).alias("key")


def _build_mix_plan(
    spark: SparkSession, words_by_source: Mapping[Source, int], config: MixConfig
) -> tuple[DataFrame, list[int], int]:
    """Return the plan (one row per source), each source's block quota, and the block size in words."""
    sources = sorted(words_by_source, key=lambda source: (source is None, source))
    sizes = [words_by_source[source] for source in sources]
    budget = Fraction(config.share) * sum(sizes)
    targets = compute_capped_targets(
        sizes, config.weights_of(sources), budget, config.max_epochs
    )
    block_words = max(config.block_words, math.ceil(budget / _MAX_BLOCKS))
    quotas = [-(-round(target) // block_words) for target in targets]

    rng = random.Random(config.seed)
    rows, start = [], 0
    for i, (source, size, target, num_blocks) in enumerate(
        zip(sources, sizes, targets, quotas, strict=True)
    ):
        stride, shift = _draw_affine_permutation(num_blocks, rng)
        rows.append(
            (
                i,
                source,
                size,
                start,
                float(target),
                round(target),
                num_blocks,
                stride,
                shift,
            )
        )
        start += size
    return literal_table(spark, rows, _PLAN_COLUMNS), quotas, block_words


def _draw_affine_permutation(count: int, rng: random.Random) -> tuple[int, int]:
    """Return a random stride and shift such that (stride * n + shift) mod `count` permutes `range(count)`."""
    while count > 1:
        stride = rng.randrange(1, count)
        if math.gcd(stride, count) == 1:
            return stride, rng.randrange(count)
    return 1, 0


def _assign_blocks_to_shards(
    plan_df: DataFrame, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Return (source_no, block, shard), assigning every block of the mix to exactly one shard."""

    def compute_quotas(batches: Batches) -> Batches:
        root_quotas = np.array(quotas, np.int64)
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_quota(
                    root_quotas, num_shards, shard, seed
                )
                source_ids = np.flatnonzero(counts)
                columns = [
                    np.full(len(source_ids), shard),
                    source_ids,
                    offsets[source_ids],
                    counts[source_ids],
                ]
                yield pa.record_batch(columns, ["shard", "source_no", "earlier", "own"])

    shards_df = plan_df.sparkSession.range(num_shards if any(quotas) else 0)
    return (
        map_batches(
            shards_df,
            compute_quotas,
            "shard bigint, source_no bigint, earlier bigint, own bigint",
        )
        .join(broadcast(plan_df), "source_no")
        .selectExpr("*", "explode(sequence(earlier, earlier + own - 1)) AS turn")
        .selectExpr(
            "int(source_no)", "(stride * turn + shift) % blocks AS block", "int(shard)"
        )
    )


def _split_into_block_spans(documents_df: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries, one row per document, epoch and block, up to the source's quota."""
    blocks_sql = (
        f"sequence(begin div {block_words}, (begin + length - 1) div {block_words})"
    )
    return (
        documents_df.where("size > 0 AND start < quota")
        .selectExpr(
            "*", "posexplode(sequence(start, quota - 1, source_size)) AS (epoch, begin)"
        )
        .selectExpr("*", "least(size, quota - begin) AS length")
        .selectExpr("*", f"explode({blocks_sql}) AS block")
        .selectExpr("*", f"greatest(block * {block_words} - begin, 0) AS first_word")
        .selectExpr(
            "*",
            f"least((block + 1) * {block_words} - begin, length) - first_word AS words",
        )
    )


def mix_sources(docs_df: DataFrame, config: MixConfig) -> MixResult:
    """Sample documents and assign them to shards, based on `doc_id`, `source` and the words in `text`.

    `draws` has (row_no, key, source, size, epoch, length, block, first_word, words, shard, position); a shard
    is read in `position` order. Documents are included in full regardless of size, except that the last one
    sampled from a source is truncated to `length` so the source hits its target exactly. The result depends
    on the rows and the config, not on their partitioning or order.

    A null source is treated like any other, and sources without a weight are excluded. Null or blank text has
    no words and is never sampled. Duplicate rows and rows with a null id count as separate documents. Other
    columns are ignored, and empty input produces an empty mix.
    """
    sizes_df = materialize(
        docs_df.select(_key(), "source", word_count(text_or_empty()).alias("size")),
        "sizes",
    )
    words_by_source = dict(
        sizes_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(words_by_source) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    plan_df, quotas, block_words = _build_mix_plan(
        docs_df.sparkSession, words_by_source, config
    )

    joined_df = sizes_df.join(
        broadcast(plan_df), sizes_df["source"].eqNullSafe(plan_df["source"])
    )
    hashed_df = joined_df.selectExpr(
        "source_no", f"xxhash64({config.seed}L, key) AS lot", "key", "size"
    )
    cumulative_df, _ = with_running_totals(hashed_df, ["source_no", "lot", "key"])
    documents_df = cumulative_df.join(broadcast(plan_df), "source_no").selectExpr(
        "*", "rows_before AS row_no", "size_before - source_start AS start"
    )
    total_words = sum(quotas) * block_words
    num_shards = config.shards or max(
        _FEWEST_SHARDS, math.ceil(total_words / _WORDS_PER_SHARD)
    )
    span_cols = ("epoch", "length", "block", "first_word", "words")
    draws_df = (
        _split_into_block_spans(documents_df, block_words)
        .join(
            _assign_blocks_to_shards(plan_df, quotas, num_shards, config.seed).hint(
                "merge"
            ),
            ["source_no", "block"],
        )
        .withColumn("position", xxhash64("lot", "row_no", "epoch", "block"))
        .select("row_no", "key", "source", "size", *span_cols, "shard", "position")
    )
    return MixResult(documents_df, draws_df, total_words, num_shards)


def build_mixed_documents(
    docs_df: DataFrame, config: MixConfig, shard_column: str | None = None
) -> DataFrame:
    """Return each row of `docs_df` once per time it is sampled, ordered by shard and shuffled within shards.

    Documents are not split: each goes to the shard of its first word, and no partition spans two shards.
    Columns are unchanged, except that the `text` that reaches a source's target is truncated there. Rows with
    the same id, source and text are all represented by the one whose JSON sorts first.
    If `shard_column` is set, each row's shard is added under that name.
    """
    mix = mix_sources(docs_df, config)
    deduped_df = docs_df.groupBy(_key()).agg(
        min_by(struct("*"), tie_breaker(docs_df)).alias("row")
    )
    truncated_text = when(
        col("length") < col("size"), first_words(col("row.text"), col("length"))
    )
    row = col("row").withField("text", truncated_text.otherwise(col("row.text")))
    if shard_column:
        row = row.withField(shard_column, col("shard"))

    shuffle_partitions = int(
        docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    files_per_shard = max(
        1, min(shuffle_partitions, mix.words // _WORDS_PER_SHARD_FILE) // mix.shards
    )
    partition_id = expr(
        f"int(shard * {files_per_shard} + shiftright((shiftright(position, 32) + {2**31}L) * {files_per_shard}, 32))"
    )
    mixed_df = (
        mix.draws.where("first_word = 0")
        .join(deduped_df, "key")
        .select("shard", "position", row.alias("row"))
    )
    return (
        mixed_df.repartitionById(mix.shards * files_per_shard, partition_id)
        .sortWithinPartitions("position")
        .select("row.*")
    )
