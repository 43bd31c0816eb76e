"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "size shard slot kept keep_id group_size hash content rank word bits row key score lang_pred fingerprint "
    "component_id start end kind length ids offset sequence_id n_tokens ticket found count position epoch"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    records = [dict(zip(_COLUMNS, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(_COLUMNS))
    ).coalesce(partitions)


def with_colliding_columns(
    df: DataFrame, columns: Iterable[str] = COLLIDING_COLUMNS
) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in columns})


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustrnlé", k=rng.randint(1, 8)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, ties, and a duplicate row."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n", "en", None),
        (4, make_random_text(4, 120_000), "fr", "b"),
        (5, make_random_text(5, 40), "en", "b"),
        (5, make_random_text(5, 40), "en", "b"),
        (6, make_random_text(6, 40), None, None),
        (7, make_random_text(6, 40), "fr", "c"),
        (None, make_random_text(8, 40), "en", "c"),
        (-9, "日本語 🙂 \x00 é", "ja", "é"),
    ]
