"""Task-local phrase mining operations on a single slice of texts or a single shard.

A shard is a text with one truncated suffix ("stub") per line: a corpus word plus the words that follow it in
its segment, up to the maximum phrase length. Each phrase occurrence is therefore a prefix of exactly one stub.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartloom.llm.hashing import WordBloomFilter, mix64, hash_words
from chartloom.llm.text import word_bounds

# Phrases never span these characters.
SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

_SEGMENT_TRANSLATION_TABLE = bytes.maketrans(
    (ascii_uppercase + SEGMENT_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(SEGMENT_DELIMITERS)).encode(),
)
# Stubs overlap, and Zstandard exploits that redundancy better than shuffle compression, except on short texts.
_CODEC, _LEAST_COMPRESSED = "zstd", 512
_COUNTS_SCHEMA = pa.schema({"phrase": pa.binary(), "count": pa.int64()})


def _compress_text(text: bytes) -> bytes:
    return (
        text
        if len(text) < _LEAST_COMPRESSED
        else pa.compress(text, _CODEC, asbytes=True)
    )


def decompress_shard(shard: pa.Table) -> list[bytes]:
    """Decompress the stub texts in rows produced by `TokenizedLines.stubs_by_band`."""
    rows = zip(shard["stubs"].to_pylist(), shard["text_bytes"].to_pylist(), strict=True)
    return [
        data if n < _LEAST_COMPRESSED else pa.decompress(data, n, _CODEC, asbytes=True)
        for data, n in rows
    ]


@dataclass(frozen=True)
class TokenizedLines:
    """Dictionary-encoded lines: `ids` index into `vocabulary`, and `starts` holds each line's offset in `ids`."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def parse(cls, text: bytes) -> TokenizedLines:
        word_starts, word_ends = word_bounds(text)
        offsets = np.cumulative_sum(word_ends - word_starts, include_initial=True)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(text.translate(None, b" \t\n")),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_starts), buffers
        ).dictionary_encode()
        line_breaks = np.searchsorted(
            word_starts, np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
        )
        starts = np.append(0, line_breaks)
        lengths = np.diff(starts, append=len(word_starts))
        vocabulary = words.dictionary.cast(pa.binary())
        return cls(
            vocabulary,
            words.indices.to_numpy(),
            starts[lengths > 0],
            lengths[lengths > 0],
        )

    @classmethod
    def of_pieces(cls, texts: Iterable[bytes]) -> TokenizedLines:
        """Split documents into one line per segment, lowercasing ASCII letters."""
        return cls.parse(b"\n".join(texts).translate(_SEGMENT_TRANSLATION_TABLE))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.vocabulary.to_pylist())

    def pairs(self, num_bands: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and band (hash bucket) of every bigram within a line."""
        starts = np.delete(np.arange(len(self.ids)), self.starts + self.lengths - 1)
        bigram_hashes = (
            mix64(self.hashes)[self.ids[starts]] + self.hashes[self.ids[starts + 1]]
        )
        return starts, ((bigram_hashes >> 32) * num_bands >> 32).astype(np.int64)

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode word spans into space-separated strings."""
        bounds = np.cumulative_sum(lengths, include_initial=True)
        positions = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, self.vocabulary.take(self.ids[positions])),
            b" ",
        )

    def stubs_by_band(
        self, max_words: int, num_bands: int, frequent_words: WordBloomFilter
    ) -> dict[str, Sequence]:
        """Return each `band` with its bigram count (`pairs`) and its `stubs`, readable by `decompress_shard`.

        Stubs are truncated before the first infrequent word, and single-word stubs are dropped. Stubs are
        sorted by their first word so that they compress well.
        """
        starts, band = self.pairs(num_bands)
        unique_bands, bigram_counts = np.unique(band, return_counts=True)
        line_ends = np.repeat(self.starts + self.lengths, self.lengths)
        ends = np.where(
            frequent_words.passes(self.hashes)[self.ids],
            line_ends,
            np.arange(len(self.ids)),
        )
        lengths = np.minimum(
            np.minimum.accumulate(ends[::-1])[::-1][starts] - starts, max_words
        )

        stub_idx = np.flatnonzero(lengths >= 2)
        stub_idx = stub_idx[
            np.argsort(
                band[stub_idx] * len(self.vocabulary) + self.ids[starts[stub_idx]]
            )
        ]
        bounds = np.append(np.searchsorted(band[stub_idx], unique_bands), len(stub_idx))
        lines = pa.ListArray.from_arrays(
            bounds, self.spell(starts[stub_idx], lengths[stub_idx])
        )
        texts = pc.binary_join(lines, b"\n")
        compressed = pa.array(map(_compress_text, texts.to_pylist()), pa.binary())
        return {
            "band": unique_bands,
            "pairs": bigram_counts,
            "stubs": compressed,
            "text_bytes": pc.binary_length(texts),
        }

    def beginnings(
        self, prefix_filter: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, line indices, prefix ids) for the accepted line prefixes of each length, from two up.

        `prefix_filter` receives the line indices and prefix ids, and returns a boolean mask indexed by prefix
        id. Only accepted prefixes are extended.
        """
        line_idx = np.arange(len(self.starts))
        prefix_ids = self.ids[self.starts]
        for length in range(2, self.lengths.max(initial=0) + 1):
            has_next_word = self.lengths[line_idx] >= length
            line_idx = line_idx[has_next_word]
            next_word = self.ids[self.starts[line_idx] + length - 1]
            prefix_keys = (
                prefix_ids[has_next_word].astype(np.int64) * len(self.vocabulary)
                + next_word
            )
            prefix_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
            keep_mask = prefix_filter(line_idx, prefix_ids)[prefix_ids]
            line_idx = line_idx[keep_mask]
            prefix_ids = prefix_ids[keep_mask]
            yield length, line_idx, prefix_ids


def mine_frequent_phrases(shard: TokenizedLines, min_support: int) -> pa.Table:
    """Return (phrase, count) for every phrase that is a prefix of at least `min_support` stubs."""
    tables = [_COUNTS_SCHEMA.empty_table()]
    for length, line_idx, prefix_ids in shard.beginnings(
        lambda _, ids: np.bincount(ids) >= min_support
    ):
        counts = np.bincount(prefix_ids)
        start_by_prefix = np.zeros(len(counts), np.int64)
        start_by_prefix[prefix_ids] = shard.starts[line_idx]
        starts = start_by_prefix[counts > 0]
        phrases = shard.spell(starts, np.full(len(starts), length))
        tables.append(pa.table([phrases, counts[counts > 0]], schema=_COUNTS_SCHEMA))
    return pa.concat_tables(tables)


def count(stubs: list[bytes], candidates: list[bytes]) -> pa.Table:
    """Return (phrase, count) for each candidate that is a prefix of any stub. Candidates must be distinct."""
    combined = TokenizedLines.parse(b"\n".join(candidates + stubs))
    num_candidates = len(candidates)

    def is_candidate_prefix(line_idx: np.ndarray, prefix_ids: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                prefix_ids[line_idx < num_candidates], minlength=len(prefix_ids)
            )
            > 0
        )

    counts = np.zeros(num_candidates, np.int64)
    for length, line_idx, prefix_ids in combined.beginnings(is_candidate_prefix):
        is_complete = (line_idx < num_candidates) & (
            combined.lengths[line_idx] == length
        )
        counts[line_idx[is_complete]] = np.bincount(
            prefix_ids, line_idx >= num_candidates
        )[prefix_ids[is_complete]]
    return pa.table([candidates, counts], schema=_COUNTS_SCHEMA).filter(counts > 0)
