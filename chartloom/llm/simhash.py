"""Near-duplicate detection using SimHash, with Golay-code keys for candidate generation.

Fingerprints are deduplicated first, so exact copies add no further cost. Distinct fingerprints are bucketed by
fuzzy key and verified by Hamming distance. Each task emits only the edges needed to connect its matches,
rather than all pairs. Skewed buckets are split across tasks instead of truncated, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, count
from xxhash import xxh64_intdigest

from chartloom.llm.batches import Batches, coalesce_batches, map_batches
from chartloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from chartloom.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from chartloom.llm.sampling import ticket
from chartloom.llm.selection import apply_dedup_decisions
from chartloom.operators.frames import exprs
from chartloom.operators.joins import lookup
from chartloom.runtime.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_ROWS_PER_BATCH = 200_000
_SMALL_GROUP_THRESHOLD = 128
_SWEEP_BATCH_SIZE = 32
# Approximate number of rows sampled per full block when estimating bucket sizes.
_SAMPLES_PER_BLOCK = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text: the bitwise majority of its shingles' XXH64 hashes, repeats included.

    Letters A-Z are lowercased and words are split on ASCII whitespace. Text shorter than `shingle_words` forms
    a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return (doc_id, fingerprint) for each row, with the 64-bit fingerprint stored as a bigint."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            values = [
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(values, pa.int64())],
                ["doc_id", "fingerprint"],
            )

    texts_df = docs.selectExpr("bigint(doc_id)", "binary(text)")
    return map_batches(
        texts_df, compute_fingerprints, "doc_id bigint, fingerprint bigint"
    )


def _assign_buckets(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    def explode_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys, fingerprints = compute_fuzzy_keys(
                batch["fingerprint"].to_numpy(), max_distance
            )
            yield pa.record_batch([keys, fingerprints], ["bucket", "fingerprint"])

    return map_batches(
        fingerprints_df.select("fingerprint"),
        explode_keys,
        "bucket bigint, fingerprint bigint",
    )


def _band_masks(max_distance: int) -> np.ndarray:
    """Return `max_distance + 1` interleaved bit masks, so near-duplicates match on at least one band."""
    num_bands = max_distance + 1
    return np.array(
        [
            sum(1 << bit for bit in range(band, 64, num_bands))
            for band in range(num_bands)
        ],
        np.uint64,
    )


def _split_buckets_by_band(rows: DataFrame, max_distance: int) -> DataFrame:
    masks = _band_masks(max_distance).view(np.int64)
    band_keys = ", ".join(
        f"xxhash64(bucket, {mask}L, fingerprint & {mask}L)" for mask in masks
    )
    buckets_expr = f"if(blocks IS NULL, array(bucket), array({band_keys}))"
    return rows.selectExpr(f"explode({buckets_expr}) AS bucket", "fingerprint")


def _split_buckets_by_tile(rows: DataFrame) -> DataFrame:
    block = "pmod(hash(fingerprint), blocks)"
    other_block = f"({block} + step) % blocks"
    tile_key = f"xxhash64(bucket, least({block}, {other_block}), greatest({block}, {other_block}))"
    exploded_df = rows.selectExpr(
        "*", "explode_outer(sequence(1L, blocks - 1)) AS step"
    )
    return exploded_df.selectExpr(
        f"if(blocks IS NULL, bucket, {tile_key}) AS bucket", "fingerprint"
    )


def build_bounded_buckets(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return (bucket, fingerprint) rows in which every near-duplicate pair shares a bucket.

    Bucket sizes are limited to a small multiple of `block_rows`. Skewed buckets are first split by band, which
    has a fixed replication factor. Any that remain skewed are divided into blocks, with one bucket per pair of
    blocks. Inaccurate size estimates affect load balancing but not the results.
    """
    sample_rate = min(1.0, _SAMPLES_PER_BLOCK / block_rows)
    sample_df = _assign_buckets(
        fingerprints_df.where(ticket("fingerprint") < sample_rate), max_distance
    )
    # Each fingerprint expands to dozens of keys, so partitioning by input size would give too few tasks.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed_df = _assign_buckets(
        fingerprints_df.select("fingerprint").repartition(
            num_partitions, "fingerprint"
        ),
        max_distance,
    )
    for split_fn in (
        partial(_split_buckets_by_band, max_distance=max_distance),
        _split_buckets_by_tile,
    ):
        sizes_df = sample_df.groupBy("bucket").agg(
            ceil(count("*") / (sample_rate * block_rows)).alias("blocks")
        )
        skewed_df = materialize(sizes_df.where("blocks > 2"), "crowded")
        if skewed_df.isEmpty():
            break
        bucketed_df, sample_df = [
            split_fn(lookup(df, skewed_df, ["bucket"], "left", sample_df))
            for df in (bucketed_df, sample_df)
        ]
    return bucketed_df


def _iter_complete_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket into (buckets, fingerprints) arrays without splitting any bucket."""
    remainder = np.empty((2, 0), np.int64)
    for table in coalesce_batches(batches, _ROWS_PER_BATCH):
        rows = np.hstack(
            [remainder, [table["bucket"].to_numpy(), table["fingerprint"].to_numpy()]]
        )
        complete, remainder = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield remainder


def _label_components(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each value with the index of its connected component's representative.

    The breadth-first search compares only against unvisited values, so a dense cluster takes near-linear time.
    """
    labels = np.arange(len(values))
    queue = np.arange(0)
    unvisited = np.arange(len(values))
    while len(unvisited):
        if not len(queue):
            queue, unvisited = unvisited[:1], unvisited[1:]
        frontier = queue[:_SWEEP_BATCH_SIZE]
        queue = queue[_SWEEP_BATCH_SIZE:]
        is_neighbor = (
            np.bitwise_count(values[frontier, None] ^ values[unvisited]).min(axis=0)
            <= max_distance
        )
        labels[unvisited[is_neighbor]] = labels[frontier[0]]
        queue = np.concatenate([queue, unvisited[is_neighbor]])
        unvisited = unvisited[~is_neighbor]
    return labels


def _find_connecting_edges(
    group_keys: np.ndarray, values: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield enough edges, as index pairs, to connect all values within `max_distance` in each group.

    Large groups are searched individually. The many small groups are concatenated, largest first, and the
    resulting array is compared with itself at offsets 1, 2 and so on.
    """
    _, group_ids, sizes = np.unique(group_keys, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(sizes[group_ids] > 1)
    order = candidates[
        np.lexsort((group_ids[candidates], -sizes[group_ids[candidates]]))
    ]
    while len(order) and (size := sizes[group_ids[order[0]]]) > _SMALL_GROUP_THRESHOLD:
        members, order = order[:size], order[size:]
        yield np.stack(
            [members, members[_label_components(values[members], max_distance)]]
        )

    ordered_values = values[order]
    negated_sizes = -sizes[group_ids[order]]
    for shift in range(1, -negated_sizes.min(initial=0)):
        end = np.searchsorted(negated_sizes, -shift)
        distances = np.bitwise_count(
            ordered_values[: end - shift] ^ ordered_values[shift:end]
        )
        matches = np.flatnonzero(distances <= max_distance)
        yield np.stack([order[matches], order[matches + shift]])


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Yield verified edges within buckets. Comparing only values that share a band keeps full blocks cheap."""
    masks = _band_masks(max_distance)
    for buckets, fingerprints in _iter_complete_buckets(batches):
        _, bucket_ids, sizes = np.unique(
            buckets, return_inverse=True, return_counts=True
        )
        is_candidate = sizes[bucket_ids] > 1
        nodes, node_indices = np.unique(fingerprints[is_candidate], return_inverse=True)
        values = fingerprints[is_candidate].view(np.uint64)
        bucket_hashes = buckets[is_candidate].view(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        union_find = UnionFind(nodes)
        for mask in masks:
            for edges in _find_connecting_edges(
                bucket_hashes ^ (values & mask), values, max_distance
            ):
                union_find.unite(*node_indices[edges])
        yield union_find.stars()


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, block_rows: int = 16_384
) -> DataFrame:
    """Return (node, other) edges with the same connected components as all pairs within `max_distance` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    bucketed_df = build_bounded_buckets(distinct_df, max_distance, block_rows)
    # A total ordering ensures that a retried task emits the same edges.
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return map_batches(
        sorted_df, partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, group_size, kept) for each row of `docs`.

    Documents are connected if their Hamming distance is at most `max_distance`. `component_id` is the smallest
    id in the connected component, and that document is kept. Long texts are never truncated. Null and blank
    texts have fingerprint 0 and are matched like any other. Null ids sort last. Duplicate rows are returned
    and counted once per occurrence. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    agg_exprs = exprs("min(doc_id) AS first_id", "count(*) AS copies")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(*agg_exprs), "distinct-fingerprints"
    )

    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("root", coalesce("root", "fingerprint"))
    groups_df = members_df.groupBy("root").agg(
        *exprs("min(first_id) AS first_of_all", "sum(copies) AS group_size")
    )
    duplicates_df = lookup(
        members_df.select("fingerprint", "root"),
        groups_df.where("group_size > 1"),
        ["root"],
        "inner",
    )

    component_id = "coalesce(first_of_all, doc_id)"
    return lookup(
        fingerprints_df, duplicates_df.drop("root"), ["fingerprint"]
    ).selectExpr(
        "doc_id",
        "fingerprint",
        f"{component_id} AS component_id",
        "coalesce(group_size, 1L) AS group_size",
        f"doc_id <=> {component_id} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates` with all their columns, deduplicating repeated rows."""
    return apply_dedup_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
