"""Bounded, deterministic sampling for model fitting. Results are never computed from a sample."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**52


def ticket(key: str) -> Column:
    """Hash the key column to a deterministic pseudo-random value in [0, 1)."""
    return pmod(xxhash64(key), lit(_HASH_RANGE)) / _HASH_RANGE


def last_ticket(sample_size: int, total_rows: int) -> float:
    """Return a high-probability upper bound on the `sample_size` smallest of `total_rows` `ticket` values.

    Pre-filtering on this threshold means only about twice the sample size has to be sorted.
    """
    return (2 * sample_size + 20) / max(total_rows, 1)
