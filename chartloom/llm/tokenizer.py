"""Pretrained tokenizers that encode each distinct pre-token once instead of once per occurrence.

A pre-token is a span of text between two boundaries that the tokenizer provably never merges across, so a
text's token IDs are the concatenation of its pre-tokens' IDs. If no such boundaries can be guaranteed, each
text is a single pre-token, which is slower but equally exact. All merging is delegated to the tokenizer library.
"""

from __future__ import annotations

import json
import os
import re
import string
import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer as JsonModel

# Each Python worker caches the token IDs of the first pre-tokens it sees, which include the frequent ones.
_MAX_CACHE_BYTES = 20 * 1024 * 1024
_MERGE_BATCH_SIZE = 10_000
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# Byte-level BPE maps printable bytes to themselves and the rest, in order, to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
_LATIN_WORD = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+")

_SPACE_MARK = "\u2581"
# Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that setting.
_DISABLE_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: `occurrences[bounds[n]:bounds[n + 1]]` are text n's indices into `distinct`."""

    distinct: pa.Array
    occurrences: pa.Array
    bounds: np.ndarray


def _build_byte_pair_table(pairs: Iterable[Sequence[int]]) -> np.ndarray:
    """Build a boolean lookup table of `pairs`, indexed by each byte pair's little-endian uint16 value."""
    table = np.zeros(2**16, bool)
    table[[first | second << 8 for first, second in pairs]] = True
    return table


def _word_boundary_pairs(protected_tokens: Iterable[str]) -> np.ndarray:
    """Flag byte pairs where whitespace or punctuation follows a word, except those inside `protected_tokens`."""
    non_space_bytes = [byte for byte in range(256) if byte > 32]
    before_space = product(non_space_bytes, b" \n")
    before_punctuation = product(
        (string.ascii_letters + string.digits).encode(), string.punctuation.encode()
    )
    protected_pairs = {
        pair for token in protected_tokens for pair in pairwise(token.encode())
    }
    return _build_byte_pair_table(
        {*before_space, *before_punctuation} - protected_pairs
    )


class Tokenizer(ABC):
    """Base tokenizer, serialized to executors as the bytes of its model file and loaded once per worker."""

    def __init__(self, content: bytes):
        self._content = content
        self._remembered = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
        self._cut_between = _build_byte_pair_table([])
        self._never_cut_after = _build_byte_pair_table([])

    def __reduce__(self):
        return _opened, (type(self), self._content)

    @abstractmethod
    def vocabulary(self) -> list[str]:
        """Return the decoded text of each token."""

    @abstractmethod
    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode each pre-token independently with the tokenizer library."""

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens. Null texts produce none."""
        texts = self._prepared(texts.cast(pa.large_string()).fill_null(""))
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8
        )
        base_offset = int(text_offsets[0])
        num_bytes = int(text_offsets[-1] - text_offsets[0])

        is_start = np.zeros(num_bytes + 1, bool)
        if num_bytes > 1:
            byte_pairs = np.ndarray(
                num_bytes - 1, "<u2", data_buffer, base_offset, strides=1
            ).copy()
            is_start[1:-1] = self._cut_between[byte_pairs]
            is_start[2:] &= ~self._never_cut_after[byte_pairs]
        is_start[text_offsets - base_offset] = True
        starts = np.flatnonzero(is_start) + base_offset

        pre_tokens = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), data_buffer
        )
        encoded = pre_tokens.dictionary_encode()
        return PreTokens(
            encoded.dictionary, encoded.indices, np.searchsorted(starts, text_offsets)
        )

    def ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the list of token IDs for each pre-token. `pre_tokens` must be distinct."""
        cached, cached_ids = self._remembered
        # Probe the smaller input with the larger cache to keep the hash table small.
        matches = pc.index_in(cached, pre_tokens).fill_null(-1).to_numpy()
        indices = np.full(len(pre_tokens), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = pre_tokens.filter(indices < 0)
        indices[indices < 0] = len(cached) + np.arange(len(uncached))

        batches = (
            uncached.slice(start, _MERGE_BATCH_SIZE)
            for start in range(0, len(uncached), _MERGE_BATCH_SIZE)
        )
        ids = pa.concat_arrays(
            [
                cached_ids,
                *(
                    pa.array(self.merge(batch.to_pylist()), _TOKEN_IDS_TYPE)
                    for batch in batches
                ),
            ]
        )
        if cached.nbytes + uncached.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = pa.concat_arrays([cached, uncached]), ids
        return ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        pre_tokens = self.split(texts)
        token_ids = self.ids_of(pre_tokens.distinct).take(pre_tokens.occurrences)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[pre_tokens.bounds],
        )


class JsonTokenizer(Tokenizer):
    """Tokenizer backed by a `.json` file from the `tokenizers` library.

    The byte-level BPE regex has no lookbehind and never joins a word with trailing whitespace or punctuation.
    It does join consecutive whitespace, so text is never split after a possible non-ASCII space.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        self._model = JsonModel.from_buffer(content)
        self._model.no_padding()
        self._model.no_truncation()
        added_tokens = self._model.get_added_tokens_decoder().values()
        # Splitting is safe only if no added token depends on adjacent characters or can match inside a word.
        self._is_cut = self._is_byte_level() and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or _LATIN_WORD.fullmatch(f"{token.content}a")
            for token in added_tokens
        )
        if self._is_cut:
            self._cut_between = _word_boundary_pairs(
                token.content for token in added_tokens
            )
            unicode_spaces = [
                *filter(str.isspace, map(chr, range(128, sys.maxunicode + 1))),
                "\u180e",
            ]
            self._never_cut_after = _build_byte_pair_table(
                space.encode()[-2:] for space in unicode_spaces
            )

    def _is_byte_level(self) -> bool:
        if self._model.normalizer is not None or self._model.pre_tokenizer is None:
            return False
        config = json.loads(self._model.pre_tokenizer.__getstate__())
        return (
            config["type"] == "ByteLevel"
            and config["use_regex"]
            and not config["add_prefix_space"]
        )

    def vocabulary(self) -> list[str]:
        all_ids = range(self._model.get_vocab_size())
        return [
            self._model.decode([token_id], skip_special_tokens=False)
            for token_id in all_ids
        ]

    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode each pre-token. A Latin word is a single regex match, so it takes a fast path straight to BPE."""
        tokenize_word = self._model.model.tokenize
        return [
            (
                [
                    token.id
                    for token in tokenize_word(
                        text.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
                if self._is_cut and _LATIN_WORD.fullmatch(text)
                else self._model.encode(text, add_special_tokens=False).ids
            )
            for text in pre_tokens
        ]


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer backed by a `.model` file from the `sentencepiece` library.

    There is no pre-tokenization regex, but no merge can span a byte pair that occurs in no vocabulary piece.
    This holds if the model uses byte fallback and applies no normalization other than prepending a space.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        self._model = SentencePieceProcessor(model_proto=content)
        probe = "  A\t\n\ufb01 e\u0301\u00a0\u200b\uff21  "
        preserves_text = self._model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        self._is_cut = preserves_text and any(
            map(self._model.is_byte, range(len(self._model)))
        )
        if self._is_cut:
            self._model = SentencePieceProcessor(
                model_proto=content + _DISABLE_DUMMY_PREFIX_PROTO
            )
            self._cut_between = _word_boundary_pairs(self.vocabulary())

    def _prepared(self, texts: pa.Array) -> pa.Array:
        if not self._is_cut:
            return texts
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def vocabulary(self) -> list[str]:
        model = self._model
        piece_ids = (
            piece_id
            for piece_id in range(len(model))
            if not model.is_byte(piece_id) and not model.is_control(piece_id)
        )
        return [
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in piece_ids
        ]

    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        return self._model.encode(pre_tokens, num_threads=1)


@lru_cache(maxsize=1)
def _opened(kind: type[Tokenizer], content: bytes) -> Tokenizer:
    return kind(content)


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a `.json` or `.model` tokenizer from `directory`, which defaults to $TOKENIZER_DIR.

    The file only needs to exist on the machine that submits the job.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"]) / filename
    classes_by_suffix = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if path.suffix not in classes_by_suffix:
        raise ValueError(f"{filename} is neither a .json nor a .model tokenizer")
    return _opened(classes_by_suffix[path.suffix], path.read_bytes())
