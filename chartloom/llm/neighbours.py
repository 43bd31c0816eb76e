"""Approximate maximum inner product search (MIPS) using a permutation index.

Vectors with similar directions rank a set of pivots in a similar order. Each vector is stored with a prefix of
its pivot permutation and added to the posting list of its nearest pivot. A query probes the posting lists of
its own nearest pivots, ranks their entries together by footrule distance, and reranks the best by exact score.

Vectors with large norms have the largest inner products, so each norm band has its own posting lists. The
number of lists to probe depends on the data, so it is tuned: brute-force search on a bounded query sample gives
the ground truth, and each band is probed as far as it yields true neighbours. Recall is then checked against
the same ground truth, and while it is too low, the search is retried with more probes and deeper reranking.

Short posting lists of nearby pivots share a partition (`shelf`), so a query is shuffled there once for all of
them. Large sets of entries or queries are split into memory-bounded blocks, and each pair of blocks is a tile.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
)

from chartloom.llm.batches import Batches, batch_udf, map_batches
from chartloom.llm.permutations import (
    as_matrix,
    choose_pivots,
    footrule_distance,
    build_inverted_index,
    lengths,
    nearest_pivots,
    row_blocks,
    partition_pivots,
    expected_random_footrule,
)
from chartloom.llm.reranking import (
    RESULT_ARROW_SCHEMA,
    RESULT_SCHEMA_DDL,
    TopKAccumulator,
    VectorBatch,
)
from chartloom.llm.sampling import last_ticket, ticket
from chartloom.runtime.scratch import materialize

log = logging.getLogger(__name__)

_FEWEST_PIVOTS, MAX_PIVOTS = 256, 4096
_PREFIX_LENGTH = 128
_SIMILAR_COSINE_THRESHOLD = 0.9
_BLOCK_BYTES = 64 * 1024 * 1024
_FEWEST_BLOCK_ROWS = 2048
_BANDS, _BANDS_PER_DOUBLING = 8, 3
_MAX_PAIRS_PER_BATCH = 2**22

_TILE_KEYS = ("shelf", "query_block", "entry_block")
# Tiles are small but compute-heavy, so use enough tasks that few tiles share one.
_TASKS_PER_TILE, _MOST_TASKS = 2, 100_000


@dataclass(frozen=True)
class PermutationIndex:
    """`entries` has (vec_id, embedding, nearest, band) for `size` vectors, each in `postings` posting lists."""

    pivots: np.ndarray
    entries: DataFrame
    size: int
    postings: int

    @property
    def prefix(self) -> int:
        return min(_PREFIX_LENGTH, len(self.pivots))

    @property
    def width(self) -> int:
        return self.pivots.shape[1]

    @property
    def entry_bytes(self) -> int:
        """Task memory used by one double-precision vector and its permutation prefix."""
        return 8 * self.width + 2 * self.prefix

    @property
    def posted(self) -> DataFrame:
        return _with_posting_lists(
            self.entries, self, _posting_list_ids_sql(self, "band", self.postings)
        )

    @cached_property
    def file_sizes(self) -> np.ndarray:
        return _count_posting_list_sizes(self.posted, self)


@dataclass(frozen=True)
class SearchConfig:
    """Settings that trade search cost against recall.

    Queries probe enough posting lists to cover `reach` of the true neighbours of `sample_size` sampled queries.
    In each tile, the top `rerank_share` of a query's candidates by footrule distance (at least 5 * k) are scored
    exactly. Both are increased, up to an exhaustive search, until the sample's recall safely exceeds `recall`.
    A block has about `block_rows` vectors, by default the number of vectors per core, capped at 64 MB.
    """

    reach: float = 0.98
    sample_size: int = 256
    rerank_share: float = 0.1
    block_rows: int | None = None
    recall: float = 0.95


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) for rows with a non-null id and a non-zero vector of finite values."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    df = vectors_df.selectExpr("bigint(vec_id)", "embedding")
    return df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def _sample_vectors(
    vectors_df: DataFrame, sample_size: int, total_rows: int
) -> pa.Table:
    sampled_df = vectors_df.select("vec_id", "embedding").where(
        ticket("vec_id") <= last_ticket(sample_size, total_rows)
    )
    return (
        sampled_df.orderBy(ticket("vec_id"), "embedding").limit(sample_size).toArrow()
    )


def _with_nearest_pivots(
    vectors_df: DataFrame, pivots: np.ndarray, count: int
) -> DataFrame:
    broadcast_pivots = vectors_df.sparkSession.sparkContext.broadcast(pivots)

    @batch_udf(vectors_df.sparkSession, "array<smallint>")
    def rank_pivots(embeddings: pa.Array) -> pa.Array:
        prefixes = nearest_pivots(
            as_matrix(embeddings, broadcast_pivots.value.shape[1]),
            broadcast_pivots.value,
            count,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(prefixes) + 1) * count, prefixes.ravel()
        )

    return vectors_df.withColumn("nearest", rank_pivots("embedding"))


def build_index(
    vectors_df: DataFrame,
    pivots: int | None = None,
    postings: int = 1,
    sample_per_pivot: int = 8,
) -> PermutationIndex:
    """Build a permutation index over the valid (vec_id, embedding) rows.

    The pivot count defaults to the square root of the row count, clamped between 256 and `MAX_PIVOTS`. Pivots
    are chosen from a sample of at most `sample_per_pivot` rows each. Lower-dimensional vectors are zero-padded.
    """
    valid_df = filter_valid_vectors(vectors_df)
    num_vectors, dim = valid_df.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 0)"
    ).first()
    num_pivots = min(pivots or max(_FEWEST_PIVOTS, math.isqrt(num_vectors)), MAX_PIVOTS)
    sample = _sample_vectors(valid_df, num_pivots * sample_per_pivot, num_vectors)
    sample_matrix = as_matrix(sample["embedding"], dim)
    pivot_matrix = choose_pivots(sample_matrix, num_pivots)
    reference_norm = np.quantile(lengths(sample_matrix), 0.995) if num_vectors else 1.0

    @batch_udf(vectors_df.sparkSession, "int")
    def assign_band(embeddings: pa.Array) -> pa.Array:
        log_ratios = np.nan_to_num(
            np.log2(reference_norm) - np.log2(lengths(as_matrix(embeddings, dim)))
        )
        return pa.array(
            np.clip(log_ratios * _BANDS_PER_DOUBLING, 0, _BANDS - 1).astype(np.int32)
        )

    permutations_df = _with_nearest_pivots(
        valid_df, pivot_matrix, min(_PREFIX_LENGTH, len(pivot_matrix))
    )
    entries_df = materialize(
        permutations_df.withColumn("band", assign_band("embedding")), "permutations"
    )
    return PermutationIndex(
        pivot_matrix, entries_df, num_vectors, min(postings, len(pivot_matrix))
    )


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` as (query_id, rank, vec_id, score), deduplicating repeated pairs."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(f"rank <= {k}")
        .distinct()
    )


def _prepare_queries(index: PermutationIndex, queries_df: DataFrame) -> DataFrame:
    return filter_valid_vectors(queries_df).withColumn(
        "embedding", F.slice("embedding", 1, index.width)
    )


def _brute_force_search(
    index: PermutationIndex, query_sample: pa.Table, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded query sample in a single scan of the index."""
    dim = index.width
    query_batch = VectorBatch.of(query_sample, dim)

    def scan_partition(batches: Batches) -> Batches:
        top_k = TopKAccumulator(query_batch, k)
        for batch in batches:
            for rows in row_blocks(len(batch), len(query_batch.ids)):
                candidates = VectorBatch.of(batch[rows], dim)
                candidates = candidates[candidates.can_rank(k)]
                top_k.rerank(
                    np.arange(len(query_batch.ids)),
                    candidates,
                    query_batch.matrix @ candidates.matrix.T,
                    2 * k,
                )
        yield top_k.found()

    return _select_top_k(
        map_batches(
            index.entries.select("vec_id", "embedding"),
            scan_partition,
            RESULT_SCHEMA_DDL,
        ),
        k,
    )


def _tune_probe_counts(
    index: PermutationIndex,
    query_sample: pa.Table,
    ground_truth_df: DataFrame,
    target_coverage: float,
) -> np.ndarray:
    """Return the number of posting lists to probe per band to cover `target_coverage` of the true neighbours.

    Each step greedily extends the band that yields the most neighbours per entry scanned.
    """
    num_pivots = len(index.pivots)
    neighbours_df = index.entries.join(broadcast(ground_truth_df), "vec_id")
    postings_df = neighbours_df.select(
        "query_id", "band", F.slice("nearest", 1, index.postings)
    )
    query_batch = VectorBatch.of(query_sample, index.width)
    pivot_ranks = np.argsort(
        nearest_pivots(query_batch.matrix, index.pivots, num_pivots), axis=1
    )
    ranks_by_query = dict(zip(query_batch.ids.tolist(), pivot_ranks, strict=True))
    cumulative_hits = np.zeros((_BANDS, num_pivots))
    for query_id, band, pivot_ids in postings_df.collect():
        cumulative_hits[band, ranks_by_query[query_id][pivot_ids].min() :] += 1

    bands = np.arange(_BANDS)
    last_rank = np.zeros(_BANDS, np.int64)
    band_sizes = index.file_sizes.reshape(_BANDS, num_pivots).sum(axis=1, keepdims=True)
    while (
        missing := target_coverage * cumulative_hits[:, -1].sum()
        - cumulative_hits[bands, last_rank].sum()
    ) > 0:
        gains = np.clip(
            cumulative_hits - cumulative_hits[bands, last_rank, None], 0, missing
        )
        gain_per_entry = gains / np.maximum(
            band_sizes * (np.arange(num_pivots) - last_rank[:, None]), 1
        )
        band, rank = np.unravel_index(gain_per_entry.argmax(), gain_per_entry.shape)
        last_rank[band] = rank
    return last_rank + 1


def _recall_lower_bound(ground_truth_df: DataFrame, results_df: DataFrame) -> float:
    """Estimate a lower bound on recall over all queries: the sample mean minus three standard errors."""
    join_keys = ["query_id", "vec_id"]
    hits_df = results_df.join(
        broadcast(ground_truth_df), join_keys, "left_semi"
    ).selectExpr(*join_keys, "true AS is_hit")
    recall_df = (
        ground_truth_df.join(hits_df, join_keys, "left")
        .groupBy("query_id")
        .agg(expr("count(is_hit) / count(*) AS r"))
    )
    return recall_df.selectExpr(
        "coalesce(avg(r) - 3 * stddev_pop(r) / sqrt(count(*)), 1)"
    ).first()[0]


def _with_posting_lists(
    vectors_df: DataFrame, index: PermutationIndex, list_ids_sql: str
) -> DataFrame:
    prefix_sql = f"slice(nearest, 1, {index.prefix}) AS nearest"
    return vectors_df.selectExpr(
        "vec_id", "embedding", prefix_sql, f"{list_ids_sql} AS files"
    )


def _posting_list_ids_sql(index: PermutationIndex, band: int | str, count: int) -> str:
    """Return a SQL expression for the posting list ids of a row's `count` nearest pivots in a band."""
    return f"transform(slice(nearest, 1, {count}), pivot -> {band} * {len(index.pivots)} + pivot)"


def _count_posting_list_sizes(
    vectors_df: DataFrame, index: PermutationIndex
) -> np.ndarray:
    """Count the vectors per posting list id in `files`. Collects one row per list to the driver."""
    sizes = np.zeros(_BANDS * len(index.pivots), np.int64)
    for list_id, count in (
        vectors_df.select(explode("files").alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ):
        sizes[list_id] = count
    return sizes


def _group_by_tile(
    index: PermutationIndex,
    queries_df: DataFrame,
    probe_counts: np.ndarray,
    block_rows: int,
) -> tuple[GroupedData, GroupedData]:
    """Group queries and entries by tile, restricting `files` to the posting lists in the tile's partition."""
    permutations_df = materialize(
        _with_nearest_pivots(
            queries_df, index.pivots, max(index.prefix, *probe_counts.tolist())
        ),
        "queries",
    )
    probes_sql = ", ".join(
        _posting_list_ids_sql(index, band, count)
        for band, count in enumerate(probe_counts)
    )
    probes_df, partition_ids = _with_posting_lists(
        permutations_df, index, f"concat({probes_sql})"
    ), np.empty(0, np.int32)
    for sizes in index.file_sizes.reshape(_BANDS, -1):
        band_partitions = (
            partition_pivots(index.pivots, sizes, block_rows)
            if sizes.any()
            else np.zeros(len(sizes), np.int32)
        )
        partition_ids = np.append(
            partition_ids, partition_ids.max(initial=-1) + 1 + band_partitions
        )
    num_queries = probes_df.count()
    query_counts = _count_posting_list_sizes(probes_df, index)
    entry_counts = index.file_sizes
    log.info(
        "a query meets %.2f postings per entry",
        query_counts / max(num_queries, 1) @ entry_counts / index.size,
    )
    row_counts = {
        "query": np.bincount(partition_ids, query_counts).clip(max=num_queries),
        "entry": np.bincount(partition_ids, entry_counts),
    }
    block_counts = {
        side: np.ceil(counts / block_rows).astype(np.int32)
        for side, counts in row_counts.items()
    }
    num_tasks = int(
        np.clip(
            block_counts["query"].astype(float)
            @ block_counts["entry"]
            * _TASKS_PER_TILE,
            1,
            _MOST_TASKS,
        )
    )

    def get_partition_id(list_id: Column) -> Column:
        return lit(partition_ids)[list_id]

    def get_block_count(side: str) -> Column:
        return lit(block_counts[side])[col("shelf")]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.withColumn(
                "shelf", explode(array_distinct(transform("files", get_partition_id)))
            )
            .where(get_block_count(other_side) > 0)
            .withColumn(
                "files",
                F.filter(
                    "files", lambda list_id: get_partition_id(list_id) == col("shelf")
                ),
            )
            .withColumn(f"{side}_block", pmod(F.hash("vec_id"), get_block_count(side)))
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), get_block_count(other_side) - 1)),
            )
            .repartition(num_tasks, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    return assign_tiles(probes_df, "query", "entry"), assign_tiles(
        index.posted, "entry", "query"
    )


def _search_tile(
    queries: pa.Table,
    entries: pa.Table,
    pivots: int,
    prefix_length: int,
    dim: int,
    k: int,
    rerank_share: float,
) -> pa.Table:
    """Rank each query's candidates across its posting lists in a tile by footrule distance, and rerank the best."""
    if not len(queries) or not len(entries):
        return RESULT_ARROW_SCHEMA.empty_table()
    entries = entries.filter(VectorBatch.of(entries, dim).can_rank(k))
    candidates = VectorBatch.of(entries, dim)
    top_k = TopKAccumulator(VectorBatch.of(queries, dim), k)
    query_prefixes, entry_prefixes = (
        as_matrix(table["nearest"], prefix_length, np.int16)
        for table in (queries, entries)
    )
    postings = build_inverted_index(entries["files"])
    entry_norms = lengths(candidates.matrix)
    baseline_distance = np.float32(
        max(expected_random_footrule(prefix_length, pivots), 1.0)
    )
    for block in row_blocks(
        len(queries), max(len(entries), pivots), _MAX_PAIRS_PER_BATCH
    ):
        rows = np.arange(len(queries))[block]
        queries_by_list = build_inverted_index(queries["files"][block])
        # Footrule distance grows with angular distance, giving a cosine estimate. Scaling by norm makes it a score.
        cosines = np.full((len(rows), len(entries)), -np.inf, np.float32)
        for list_id in queries_by_list.keys() & postings.keys():
            distances = footrule_distance(
                query_prefixes[rows[queries_by_list[list_id]]],
                entry_prefixes[postings[list_id]],
                pivots,
            )
            cosines[np.ix_(queries_by_list[list_id], postings[list_id])] = (
                1 - (distances / baseline_distance) ** 2
            )
        for chunk in row_blocks(len(rows), len(entries)):
            rerank_depths = np.maximum(
                5 * k, np.ceil(rerank_share * np.isfinite(cosines[chunk]).sum(axis=1))
            )
            # Permutations nearly identical to the query's cannot be ranked reliably, so they all tie for first.
            is_similar = cosines[chunk] >= _SIMILAR_COSINE_THRESHOLD
            approx_scores = np.where(is_similar, np.inf, cosines[chunk] * entry_norms)
            top_k.rerank(
                rows[chunk],
                candidates,
                approx_scores,
                rerank_depths.astype(int) + is_similar.sum(axis=1),
            )
    return pa.table(top_k.found())


def _scan_posting_lists(
    index: PermutationIndex,
    queries_df: DataFrame,
    k: int,
    probe_counts: np.ndarray,
    rerank_share: float,
    block_rows: int,
) -> DataFrame:
    """Search each query's nearest `probe_counts` posting lists per band. Tiles emit only the top `k` per query."""
    search_args = (len(index.pivots), index.prefix, index.width, k, rerank_share)

    def search(queries: pa.Table, entries: pa.Table) -> pa.Table:
        return _search_tile(queries, entries, *search_args)

    query_groups, entry_groups = _group_by_tile(
        index, queries_df, probe_counts, block_rows
    )
    return materialize(
        _select_top_k(
            query_groups.cogroup(entry_groups).applyInArrow(search, RESULT_SCHEMA_DDL),
            k,
        ),
        "neighbours",
    )


def search_index(
    index: PermutationIndex,
    queries_df: DataFrame,
    k: int,
    config: SearchConfig | None = None,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours, excluding itself, as (query_id, rank, vec_id, score).

    Queries are (vec_id, embedding) rows. The score is the double-precision inner product of the unnormalised
    vectors, with ties broken by the smaller id. A query whose posting lists hold fewer than `k` entries falls
    back to probing all lists, so it gets `k` rows or as many as exist.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite value, are
    skipped. Duplicate rows count once. Other columns are ignored, and empty input returns no rows.
    """
    config = config or SearchConfig()
    valid_queries_df = _prepare_queries(index, queries_df)
    if not index.size:
        return valid_queries_df.limit(0).selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score"
        )
    query_sample = _sample_vectors(
        valid_queries_df, config.sample_size, valid_queries_df.count()
    )
    ground_truth_df = materialize(
        _brute_force_search(index, query_sample, k), "true-neighbours"
    )
    rows_per_core = max(
        _FEWEST_BLOCK_ROWS,
        index.size // queries_df.sparkSession.sparkContext.defaultParallelism,
    )
    block_rows = config.block_rows or min(
        rows_per_core, _BLOCK_BYTES // index.entry_bytes
    )

    max_probes = np.full(_BANDS, len(index.pivots))
    probe_counts = _tune_probe_counts(
        index, query_sample, ground_truth_df, min(config.reach, 1)
    )
    rerank_share = config.rerank_share
    results_df = _scan_posting_lists(
        index, valid_queries_df, k, probe_counts, rerank_share, block_rows
    )
    while (rerank_share < 1 or any(probe_counts < max_probes)) and _recall_lower_bound(
        ground_truth_df, results_df
    ) < config.recall:
        probe_counts = np.minimum(probe_counts + probe_counts // 2 + 1, max_probes)
        rerank_share = min(4 * rerank_share + 0.01, 1)
        results_df = _scan_posting_lists(
            index, valid_queries_df, k, probe_counts, rerank_share, block_rows
        )

    complete_ids_df = results_df.where(f"rank = {min(k, index.size)}").selectExpr(
        "query_id AS vec_id"
    )
    incomplete_queries_df = materialize(
        valid_queries_df.join(complete_ids_df, "vec_id", "left_anti"), "starved-queries"
    )
    if incomplete_queries_df.isEmpty():
        return results_df
    complete_results_df = results_df.join(
        incomplete_queries_df.selectExpr("vec_id AS query_id"), "query_id", "left_anti"
    )
    return complete_results_df.union(
        _scan_posting_lists(
            index, incomplete_queries_df, k, max_probes, rerank_share, block_rows
        )
    )


def measure_recall(
    index: PermutationIndex,
    queries_df: DataFrame,
    results_df: DataFrame,
    k: int,
    sample_size: int = 1000,
) -> float:
    """Compute recall@k of `results_df` against brute-force search on at most `sample_size` queries."""
    valid_queries_df = _prepare_queries(index, queries_df)
    ground_truth_df = materialize(
        _brute_force_search(
            index,
            _sample_vectors(valid_queries_df, sample_size, valid_queries_df.count()),
            k,
        ),
        "true-neighbours",
    )
    hits_df = results_df.join(
        broadcast(ground_truth_df), ["query_id", "vec_id"], "left_semi"
    )
    return (
        1.0 if ground_truth_df.isEmpty() else hits_df.count() / ground_truth_df.count()
    )
