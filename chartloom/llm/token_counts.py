"""Exact token counting with a fast path for pre-tokens that encode to a single token.

A vocabulary string does not always encode to one token, because the merge rules may split it differently. Each
vocabulary string is therefore encoded in isolation once, before the job runs. Pre-tokens that match a verified
single-token string are counted as 1 directly, and only the rest go through the merge step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartloom.llm.batches import batch_udf, iter_text_slices
from chartloom.llm.tokenizer import Tokenizer


def find_single_token_strings(tokenizer: Tokenizer) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token in isolation."""
    vocabulary = sorted(set(tokenizer.vocabulary()))
    return pa.array(vocabulary, pa.large_string()).filter(
        [len(ids) == 1 for ids in tokenizer.merge(vocabulary)]
    )


def _counts(
    texts: pa.Array, tokenizer: Tokenizer, single_token_strings: pa.Array
) -> np.ndarray:
    pre_tokens = tokenizer.split(texts)
    needs_merging = ~pc.is_in(pre_tokens.distinct, single_token_strings).to_numpy(
        zero_copy_only=False
    )
    token_ids = tokenizer.ids_of(pre_tokens.distinct.filter(needs_merging))
    counts = np.ones(len(pre_tokens.distinct), np.int64)
    counts[needs_merging] = token_ids.value_lengths().to_numpy()
    cumulative_counts = np.cumulative_sum(
        counts[pre_tokens.occurrences.to_numpy()], include_initial=True
    )
    return np.diff(cumulative_counts[pre_tokens.bounds])


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `n_tokens`, the token count of each row's `text`, excluding BOS, EOS and padding tokens.

    Null or empty text has 0 tokens, and long text is never truncated. Special-token strings in the text follow
    the tokenizer library's default behavior. Duplicate rows and other columns are preserved, but an existing
    `n_tokens` column is replaced. Empty input returns no rows. No shuffle is required.
    """
    single_token_strings = find_single_token_strings(tokenizer)

    @batch_udf(docs.sparkSession, "bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_text_slices(texts):
            counts[row_slice] = _counts(
                texts[row_slice], tokenizer, single_token_strings
            )
        return pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens_udf("text"))
