"""Substring deduplication: remove long passages that also occur in an earlier document.

The first pass counts sliding word windows in a count-min sketch, once per document. The second pass groups
only windows with an estimated count of at least two. The sketch never undercounts, so no duplicate is missed.

The sketch keys each window by its anchor (minimizer): the minimum hash of its shorter word n-grams. Identical
windows share an anchor, as do most adjacent ones, so the sketch is a tenth the size of one keyed per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.llm.batches import Batches, batch_udf, map_batches, iter_text_slices
from chartloom.llm.count_min import SketchShape, estimate_repeats
from chartloom.llm.hashing import mix64, hash_words
from chartloom.llm.text import word_bounds
from chartloom.operators.frames import exprs, with_exprs
from chartloom.operators.joins import split_by_keys
from chartloom.runtime.scratch import materialize

# The document key includes a text hash because ids may be duplicated or null.
_DOCUMENT_KEY_EXPRS = {
    "rank": f"coalesce(bigint(doc_id), {2**63 - 1}L)",
    "text_hash": "xxhash64(text)",
}
_DOCUMENT_KEY_SCHEMA = "rank bigint, text_hash bigint"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings. `words` is the window length; the other fields affect only performance.

    Shorter anchors shrink the sketch but admit more false positives from partially matching windows. Anchors
    as long as the window give each window its own key."""

    words: int = 50
    anchor_words: int = 30
    sketch: SketchShape = SketchShape()

    def __post_init__(self):
        if min(self.words, self.anchor_words) < 1:
            raise ValueError("windows and anchors have at least one word")

    def sketch_keys(self, words: list[bytes]) -> np.ndarray:
        """Return the anchor hash of each window in a text."""
        if len(words) < self.words:
            return np.empty(0, np.int64)
        ngram_size = min(self.anchor_words, self.words)
        prefix_sums = np.cumulative_sum(hash_words(words), include_initial=True)
        min_hashes = mix64(prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]).view(
            np.int64
        )
        covered = 1
        ngrams_per_window = self.words - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes

    def digests(self, words: list[bytes], starts: np.ndarray) -> bytes:
        """Return the concatenated 128-bit BLAKE2 digests of the windows at the word indices in `starts`."""
        text = b" ".join(words)
        offsets = np.cumulative_sum(
            np.fromiter(map(len, words), np.int64) + 1, include_initial=True
        )
        byte_ranges = zip(
            offsets[starts].tolist(),
            (offsets[starts + self.words] - 1).tolist(),
            strict=True,
        )
        return b"".join(
            [
                blake2b(text[start:stop], digest_size=16).digest()
                for start, stop in byte_ranges
            ]
        )


def _split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    return ((text or b"").split() for text in texts.cast(pa.binary()).to_pylist())


def _find_candidate_documents(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Find documents with a possible duplicate window. `is_repeated` aligns with their sorted distinct anchors."""

    def extract_keys(batches: Batches) -> Batches:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            keys = [
                np.unique(config.sketch_keys(words))
                for words in _split_words(chunk["text"])
            ]
            yield chunk.drop_columns("text").append_column(
                "keys", pa.array(keys, pa.list_(pa.int64()))
            )

    keys_df = map_batches(
        texts, extract_keys, f"{_DOCUMENT_KEY_SCHEMA}, keys array<bigint>"
    ).where("size(keys) > 0")
    return materialize(estimate_repeats(keys_df, config.sketch).distinct(), "suspects")


def _list_candidate_windows(
    candidates: pa.RecordBatch, config: WindowConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start word index and digest of each window that the sketch flags as repeated."""
    starts, digests = [], []
    for words, flags in zip(
        _split_words(candidates["text"]), candidates["is_repeated"], strict=True
    ):
        _, anchor_indices = np.unique(config.sketch_keys(words), return_inverse=True)
        starts.append(
            np.flatnonzero(flags.values.to_numpy(zero_copy_only=False)[anchor_indices])
        )
        digests.append(config.digests(words, starts[-1]))
    row_indices = np.repeat(np.arange(len(starts)), list(map(len, starts)))
    return (
        row_indices,
        np.concatenate(starts).astype(np.int32),
        np.frombuffer(b"".join(digests), "V16"),
    )


def _group_into_lists(
    values: np.ndarray, keys: np.ndarray, group_keys: np.ndarray
) -> pa.Array:
    """Collect `values` into one list per key in the ascending `group_keys`, with null for empty groups."""
    order = np.argsort(keys, kind="stable")
    offsets = np.append(np.searchsorted(keys[order], group_keys), len(order))
    return pa.ListArray.from_arrays(
        offsets, values[order], mask=pa.array(np.diff(offsets) == 0)
    )


def _group_windows_locally(
    candidates: pa.RecordBatch, config: WindowConfig
) -> pa.Table:
    """Pre-aggregate a batch's candidate windows before the shuffle.

    Each distinct window is emitted with its earliest document, its first position in `start` and any further
    positions in `more`. Occurrences in later documents are confirmed duplicates and are emitted as one row per
    document, with positions only in `more`. Even a very frequent passage is thus shuffled once per batch.
    """
    doc_keys = zip(
        *(candidates[name].to_pylist() for name in _DOCUMENT_KEY_EXPRS), strict=True
    )
    candidates = candidates.take(
        list({key: row for row, key in enumerate(doc_keys)}.values())
    )
    row_indices, starts, digests = _list_candidate_windows(candidates, config)
    digest_array = pa.Array.from_buffers(
        pa.binary(digests.itemsize), len(digests), [None, pa.py_buffer(digests)]
    )
    ranks, digest_ids = (
        candidates["rank"].to_numpy()[row_indices],
        digest_array.dictionary_encode().indices.to_numpy(),
    )
    min_ranks = np.full(len(digests), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, digest_ids, ranks)
    is_duplicate = ranks > min_ranks[digest_ids]

    doc_keys = {name: candidates[name] for name in _DOCUMENT_KEY_EXPRS}
    duplicate_starts = _group_into_lists(
        starts[is_duplicate], row_indices[is_duplicate], np.arange(len(candidates))
    )
    confirmed = pa.table(
        {
            **doc_keys,
            "high": doc_keys["rank"],
            "low": doc_keys["text_hash"],
            "more": duplicate_starts,
        }
    ).drop_null()

    row_indices, starts, digests, digest_ids = (
        values[~is_duplicate] for values in (row_indices, starts, digests, digest_ids)
    )
    _, first_indices, group_ids = np.unique(
        row_indices * len(is_duplicate) + digest_ids,
        return_index=True,
        return_inverse=True,
    )
    unique_indices = np.sort(first_indices)
    is_repeat = first_indices[group_ids] != np.arange(len(group_ids))
    high, low = digests[unique_indices].view(np.int64).reshape(-1, 2).T
    key_columns = {
        name: column.take(row_indices[unique_indices])
        for name, column in doc_keys.items()
    }
    repeat_starts = _group_into_lists(
        starts[is_repeat], first_indices[group_ids[is_repeat]], unique_indices
    )
    unresolved = pa.table(
        {
            **key_columns,
            "high": high,
            "low": low,
            "start": starts[unique_indices],
            "more": repeat_starts,
        }
    )
    return pa.concat_tables([unresolved, confirmed], promote_options="default")


def _find_duplicate_spans(candidates_df: DataFrame, config: WindowConfig) -> DataFrame:
    """Return (rank, text_hash, spans) for documents with duplicates. Spans are sorted, disjoint word ranges."""

    def extract_windows(batches: Batches) -> Batches:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            yield from _group_windows_locally(chunk, config).to_batches()

    schema = (
        f"{_DOCUMENT_KEY_SCHEMA}, high bigint, low bigint, start int, more array<int>"
    )
    first_starts = f"filter(starts, (start, i) -> coalesce(start - get(starts, i - 1) > {config.words}, true))"
    last_starts = f"filter(starts, (start, i) -> coalesce(get(starts, i + 1) - start > {config.words}, true))"
    spans_expr = f"zip_with({first_starts}, {last_starts}, (a, b) -> struct(a AS start, b + {config.words} AS stop))"
    return (
        map_batches(candidates_df, extract_windows, schema)
        .selectExpr("*", "min(rank) OVER (PARTITION BY high, low) AS earliest")
        .where("start IS NULL OR rank > earliest")
        .groupBy(*_DOCUMENT_KEY_EXPRS)
        .agg(
            *exprs(
                "sort_array(concat(collect_set(start), flatten(collect_set(more)))) AS starts"
            )
        )
        .selectExpr(*_DOCUMENT_KEY_EXPRS, f"{spans_expr} AS spans")
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove the words in `spans`, and the whitespace following them, from `text`."""
    word_offsets = np.append(word_bounds(text)[0], len(text))
    boundaries = [
        0,
        *(word_offsets[span[field]] for span in spans for field in ("start", "stop")),
        len(text),
    ]
    return b"".join(
        text[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            _remove_spans(text, doc_spans) if doc_spans else text
            for text, doc_spans in pairs
        ],
        pa.binary(),
    )


def remove_duplicate_passages(
    docs: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove from each `text` the words covered by a window that also occurs in a document with a smaller id.

    Adds `removed_spans`, the removed word index ranges (zero-based, `stop` exclusive). Windows are evaluated
    on the original input and compared by a 128-bit BLAKE2 digest of their words, ignoring whitespace
    differences. The remaining text keeps its formatting.

    Null texts and texts shorter than a window are unchanged, and long texts are never truncated. Rows with the
    same id are not deduplicated against each other, so duplicate rows get the same result and repeats within a
    text are kept. A null id is treated as the maximum bigint. An existing `removed_spans` column is replaced;
    all other columns are preserved. Empty input returns no rows.
    """
    passthrough_cols = ", ".join(f"`{name}`" for name in docs.drop("text").columns)
    key_exprs = (f"{expr} AS {name}" for name, expr in _DOCUMENT_KEY_EXPRS.items())
    keyed_df = docs.selectExpr(*key_exprs, "text", f"struct({passthrough_cols}) AS own")
    candidates_df = _find_candidate_documents(keyed_df.drop("own"), config)

    # Only candidate texts are shuffled, and both joins reuse that shuffle. The rows are sorted, so a retried
    # task produces the same batches.
    matched_df, unmatched_df = split_by_keys(keyed_df, candidates_df, ["rank"])
    spans_df = _find_duplicate_spans(
        matched_df.join(candidates_df.hint("merge"), list(_DOCUMENT_KEY_EXPRS)), config
    )
    deduped_text = batch_udf(docs.sparkSession, "binary")(_remove_spans_batch)(
        "text", "spans"
    ).cast("string")
    deduped_df = matched_df.join(
        spans_df.hint("merge"), list(_DOCUMENT_KEY_EXPRS), "left"
    ).withColumn("text", deduped_text)
    result_df = deduped_df.unionByName(
        with_exprs(unmatched_df, spans=f"CAST(NULL AS {_SPANS_TYPE})")
    )
    output_cols = (
        "text" if name == "text" else f"own.`{name}`"
        for name in docs.drop("removed_spans").columns
    )
    return result_df.selectExpr(
        *output_cols, "coalesce(spans, array()) AS removed_spans"
    )
