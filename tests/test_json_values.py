"""Tests for counting JSON values by path, checked against a recursive reference implementation."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from chartloom.operators.json_values import count_values
from tests.support import make_df, collect_sorted

VALID_DOCUMENTS = [
    "{}",
    '{"a": "[1]", "b": "{}"}',
    '{"a": "\\u007B}", "b": {"c": "quo\\"te \\ud83d\\ude00"}}',
    '{"a": "1", "b": {"c": "quo\\"te \\ud83d\\ude00\\n", "d": [1e-400, 1E5]}, "c": "null"}',
    '{"deep": ' + '[{"a": ' * 40 + '"end"' + "}]" * 40 + "}",
    '{"a": 1e999, "b": [-1e999, "Infinity"]}',
    '{"a": {"b": 1}, "a.b": 2, "c[]": "x", "c": ["x", null, [], {}]}',
    '{"": {"": ""}, "big": 123456789012345678901234567890123456789012345, "text": "true", "none": null}',
    '{"quote\\"d": "line\\nbreak \\u00e9 \\ud83d\\ude00", "a": {"b": -0.0, "b.c": 1, "d": 1e-400}}',
]
DUPLICATE_KEY_DOCUMENT = '{"a": "first", "b": [{"c": 1, "c": "last"}], "a": true}'


def random_json_value(rng, depth):
    kind = rng.randrange(3 if depth else 1)
    if kind == 0:
        return rng.choice([None, True, 1, 2.5, "", "x", "1", "é"])
    children = [random_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return children if kind == 1 else dict(zip("abc", children, strict=False))


def flatten_json(value, path=None):
    if isinstance(value, dict):
        yield path, "object", None
        for key, child in value.items():
            yield from flatten_json(child, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        yield path, "array", None
        for element in value:
            yield from flatten_json(element, f"{path}[]")
    elif isinstance(value, str):
        yield path, "string", value
    elif value is not None:
        yield path, "boolean" if isinstance(value, bool) else "number", None


def assert_counts_match(counts, rows):
    flattened_docs = [
        [(kind, *value) for value in flatten_json(json.loads(text))]
        for kind, text in rows
    ]
    actual = collect_sorted(counts)
    doc_counts = Counter()
    for *field, _, _, n in actual:
        doc_counts[*field] += n
    occurrences = Counter(value for doc in flattened_docs for value in doc)
    assert Counter(row[:5] for row in actual if row[4]) == {
        (*key, n): 1 for key, n in occurrences.items()
    }
    assert doc_counts == Counter(
        field for doc in flattened_docs for field in {value[:3] for value in doc}
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [
        json.dumps({key: random_json_value(rng, 4) for key in "ab"}) for _ in range(60)
    ]
    return [
        (kind, text)
        for text in texts + VALID_DOCUMENTS
        for kind in ("x", rng.choice("xy"))
    ]


def test_counts_valid_documents_without_python_udf(spark, rows):
    counts = count_values(make_df(spark, "kind string, json string", rows))
    assert "Arrow" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert_counts_match(counts, rows)


def test_counts_documents_with_duplicate_keys(spark, rows):
    mixed_rows = [*rows, ("x", DUPLICATE_KEY_DOCUMENT), ("x", DUPLICATE_KEY_DOCUMENT)]
    assert_counts_match(
        count_values(make_df(spark, "kind string, json string", mixed_rows)), mixed_rows
    )


def test_string_exceeding_variant_size_limit_is_not_truncated(spark):
    json_expr = (
        """'{"id": "x", "data": "' || repeat('A', 21000000 + id) || '"}' AS json"""
    )
    counts = count_values(spark.range(1).selectExpr("'x' AS kind", json_expr))
    value_lengths = counts.where("occurrences > 0").selectExpr(
        "path", "length(value) AS n"
    )
    assert collect_sorted(value_lengths) == [
        (None, None),
        ("data", 21_000_000),
        ("id", 1),
    ]


def test_empty_input_returns_no_counts(spark):
    assert (
        collect_sorted(count_values(make_df(spark, "kind string, json string", [])))
        == []
    )
