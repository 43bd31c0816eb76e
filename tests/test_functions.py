"""Table-driven tests for column expressions."""

from __future__ import annotations

import json
import random
from contextlib import suppress
from datetime import UTC, date, datetime
from itertools import product

from chartloom.conversion.records import extract_records
from chartloom.conversion.resources import (
    file_texts,
    extract_reference_keys,
    parse_resources,
)
from chartloom.functions import dates, references
from chartloom.functions.literals import literal
from chartloom.schemas.fhir import RESOURCE_SCHEMAS, SHARED_TYPES
from tests.support import make_df, collect_sorted


def evaluate(spark, expression: str, cases: dict) -> dict:
    return dict(
        collect_sorted(
            make_df(spark, "text string", zip(cases)).selectExpr(
                "text", f"{expression} AS result"
            )
        )
    )


def texts(spark, lines):
    return make_df(
        spark,
        "file_path string, pos bigint, json string",
        [("f", pos, line) for pos, line in enumerate(lines)],
    )


def test_parse_iso_date_uses_first_ten_characters_without_imputation(spark):
    cases = {
        "2015-03-02": date(2015, 3, 2),
        "2015-03-02T00:30:00+11:00": date(2015, 3, 2),
        "2016-02-29T23:59:59-08:00": date(2016, 2, 29),
        **dict.fromkeys(
            [
                "2015",
                "2015-03",
                "2015-3-2",
                "2015-02-29",
                " 2015-03-02",
                "0000-01-01",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, dates.parse_iso_date("text"), cases) == cases


def test_birth_date_may_be_partial_but_must_be_valid(spark):
    valid = ["1985", "1985-12", "1984-02-29"]
    invalid = [
        "85",
        "1985-13",
        "1985-00",
        "1985-02-29",
        "1985-1",
        "1985-01-01T00:00:00Z",
        "1985\n",
        "0000",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, dates.is_partial_date("text"), cases) == cases


def test_compact_date_parsing_accepts_only_valid_calendar_dates(spark):
    def try_make_date(*parts):
        with suppress(ValueError):
            return date(*parts)

    date_parts = product((0, 1900, 1996, 2000, 2024, 2099), range(14), range(33))
    cases = {
        f"{year:04}{month:02}{day:02}": try_make_date(year, month, day)
        for year, month, day in date_parts
    }
    cases |= dict.fromkeys(
        [
            "2025-01-31",
            "2025013",
            "202501311",
            "2025011 ",
            "+2020101",
            "202501T1",
            "2025011T",
        ]
    )
    assert (
        evaluate(spark, dates.number_to_date(dates.parse_date_number("text")), cases)
        == cases
    )


def test_is_after_respects_utc_offsets_and_fractional_seconds(spark):
    cases = {
        "2020-01-01T00:00:00Z": False,
        "2020-01-01T00:00:00.000000000Z": False,
        "2019-12-31T23:59:59.9999999Z": False,
        "2020-01-01T09:30:00+10:00": False,
        "2019-12-31T19:00:01-05:00": True,
        "2020-01-01T00:00:00.001Z": True,
        "2020-01-01T00:00:00.000000001Z": True,
        **dict.fromkeys(
            [
                "2021-01-01",
                "2021-01-01T00:00:00",
                "2021-02-30T00:00:00Z",
                "recently",
                None,
            ]
        ),
    }
    assert (
        evaluate(spark, dates.is_after("text", datetime(2020, 1, 1, tzinfo=UTC)), cases)
        == cases
    )


def test_instant_is_converted_to_utc_date(spark):
    cases = {
        "2026-01-05T23:59:59Z": date(2026, 1, 5),
        "1970-01-01T00:30:00+01:00": date(1969, 12, 31),
    }
    assert (
        evaluate(spark, dates.to_utc_date(dates.parse_instant("text")), cases) == cases
    )


def test_literal_escapes_quotes_and_backslashes(spark):
    values = ['O\'Neil \\ "x"', date(1850, 1, 1), -1.5e-9, 7, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_extract_reference_keys_handles_all_reference_forms(spark):
    cases = {
        '{"reference": "Patient/1"}': ("relative", "1", False),
        '{"reference": "\\tPatient/aB/_history/2\\n"}': ("relative", "aB", False),
        '{"reference": "Patient/1/"}': ("relative", None, False),
        '{"reference": "https://ehr.example/r4/Patient/1/_history/2"}': (
            "absolute",
            "1",
            False,
        ),
        '{"reference": "https://ehr.example"}': ("absolute", None, False),
        '{"reference": "urn:uuid:a/b"}': ("urn", "a/b", False),
        '{"reference": "urn:oid:1.2"}': ("urn", "1.2", False),
        '{"reference": "urn:oid:"}': ("urn", None, False),
        '{"reference": "1234"}': ("bare", "1234", False),
        '{"reference": "httpd"}': ("bare", "httpd", False),
        '{"reference": 1234}': ("none", None, False),
        '{"reference": "#inner"}': ("contained", None, False),
        '{"reference": "  "}': ("none", None, False),
        "{}": ("none", None, False),
        '{"identifier": {"value": "7"}}': ("none", None, True),
        '{"reference": "", "identifier": {"use": "usual"}}': ("none", None, True),
        '{"reference": null, "identifier": {"value": "7"}}': ("none", None, True),
        '{"identifier": {"value": null}}': ("none", None, False),
        '{"reference": "a", "identifier": {"value": "7"}}': ("bare", "a", False),
    }
    lines = [
        f'{{"subject": {reference_json}, "patient": null, "context": "no object"}}'
        for reference_json in cases
    ]
    actual = collect_sorted(
        extract_reference_keys(texts(spark, lines)),
        "pos",
        "form",
        "ref_key",
        "is_logical",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_parse_resources_requires_exactly_one_json_object(spark):
    # The malformed lines are synthetic test data.
    malformed = [
        '{"id": "a"',
        "[1]",
        '[{"id": "a"}]',
        "null",
        '"a"',
        "7",
        "",
        "<html>",
        "{'id': 'a'}",
        '{"id": "a",}',
    ]
    malformed += [
        '{"id": "a"} x',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"}}',
        '{"id": "a", "meta": {"x": tru}}',
    ]
    valid = {
        '{"id": "a"}\r': "a",
        '{"\\u0069d": "\\u00e9"}': "é",
        '{"id": ""}': None,
        "{}": None,
    }
    valid |= {'{"meta": [1], "id": "a"}': "a", '{"contained": [{"id": "inner"}]}': None}
    parsed = parse_resources(
        texts(spark, [*malformed, *valid]), {"meta": "struct<x: boolean>"}
    )
    actual = [
        row[1:] for row in collect_sorted(parsed, "pos", "malformed", "resource_id")
    ]
    assert actual == [(True, None)] * len(malformed) + [
        (False, resource_id) for resource_id in valid.values()
    ]


def test_extract_nested_targets_matches_at_any_depth_but_not_inside_strings(spark):
    cases = {
        '{"a": [{"b": {"reference" : "Location/1"}}, {"reference":"Location/1"}]}': [
            "Location/1",
            "Location/1",
        ],
        '{"reference": "https://ehr.example/r4/Medication/2/_history/1"}': [
            "Medication/2"
        ],
        '{"\\u0072efere\\u006Ece": "Organization\\/\\u00e9"}': ["Organization/é"],
        '{"note": "{\\"reference\\": \\"Location/1\\"}"}': [],
        '{"x\\"reference": "Location/1", "preference": "Location/2"}': [],
        '{"a": {"reference": " Location/1"}, "b": {"reference": "Location"}, "c": {"reference": 5}}': [],
        '{"a": {"reference": "Patient/1"}, "b": {"reference": "urn:Location/1"}}': [],
        '{"reference": "Location/'
        + "x\\n" * 20_000
        + '"}': ["Location/" + "x\n" * 20_000],
    }
    assert (
        evaluate(spark, references.extract_nested_targets("text", SHARED_TYPES), cases)
        == cases
    )


def test_extract_records_preserves_resource_type_and_id_on_schema_mismatch(spark):
    rng = random.Random(1)
    field_names = sorted(
        {field for schema in RESOURCE_SCHEMAS.values() for field in schema}
    )
    field_names += [
        "coding",
        "reference",
        "value",
        "line",
        "start",
        "id",
        "resourceType",
    ]

    def random_value(depth):
        kind = rng.randrange(3 if depth else 1)
        if kind == 1:
            return [random_value(depth - 1) for _ in range(rng.randrange(4))]
        if kind == 2:
            return {
                name: random_value(depth - 1)
                for name in rng.sample(field_names[-9:], rng.randrange(4))
            }
        return rng.choice([None, True, 7, 1.5, "", "text"])

    expected, lines = [], []
    for n in range(2000):
        expected.append((n, rng.choice([*RESOURCE_SCHEMAS, "Claim"]), f"id-{n}"))
        fields = [(name, random_value(3)) for name in rng.sample(field_names[:-2], 6)]
        fields += zip(("resourceType", "id"), expected[-1][1:], strict=True)
        lines.append(json.dumps(dict(rng.sample(fields, len(fields)))))
    assert (
        collect_sorted(
            extract_records(texts(spark, lines)), "pos", "resource_type", "resource_id"
        )
        == expected
    )


def test_non_object_bundle_entries_are_skipped_without_shifting_positions(spark):
    entries = [
        {"resource": {"id": "a"}},
        "stray",
        None,
        [1],
        {},
        {"resource": {"id": "b"}},
    ]
    body = json.dumps({"entry": entries, "resourceType": "Bundle"})
    parsed = parse_resources(
        file_texts(make_df(spark, "file_path string, body string", [("f", body)]))
    )
    assert collect_sorted(parsed, "pos", "resource_id") == [(1, "a"), (6, "b")]
