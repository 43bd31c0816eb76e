"""Tests for secret scanning. All credentials, usernames and hosts are fake."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from chartloom.llm import queries
from chartloom.llm.secret_scan import RULES, SECRET, find_secrets
from tests.llm.corpus import documents, make_edge_case_rows, with_colliding_columns
from tests.support import collect_sorted

ACCESS_KEY_ID = "AKIA" + "TEST" * 4
BARE_SECRET = "Zz9/" * 10
FILLER = "nothing to see here " * 15


def find_standalone_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, value_group, min_length in rules
        for match in re.finditer(pattern, text, re.I | re.A if kind == "assign" else 0)
        if len(match[value_group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_standalone_findings_match_reference_regexes(spark, tmp_path, sample_sql):
    rng = random.Random(4)
    fragments = [
        "token",
        "SECRET",
        "api_key",
        "ſecret",
        ": ",
        "=",
        " = '",
        '"',
        " ",
        "\n\n",
        "🙂",
        "AKIA",
        "TESTTEST",
    ]
    fragments += ["0123456789abcdef", "0123456789abcdef", "abc", "Passwd:"]
    rows = make_edge_case_rows() + [
        (10 + i, "".join(rng.choices(fragments, k=40))) for i in range(600)
    ]
    rows += [
        (1000, "token: secret: abcdefghij"),
        (1001, f"é {ACCESS_KEY_ID} " * 5000),
        *[(1002, ACCESS_KEY_ID)] * 2,
    ]
    rows += collect_sorted(
        sample_sql.run("SELECT doc_id + 2000 AS doc_id, text FROM documents")
    )
    with_colliding_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected = {}
    for doc_id, text, *_ in rows:
        findings = find_standalone_secrets(text or "")
        kind_counts = Counter(kind for kind, *_ in findings)
        expected[doc_id] = [
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        ], [":".join(map(str, finding)) for finding in findings]
    report = collect_sorted(queries.secret_spans(spark, str(tmp_path)))
    assert Counter(doc_id for doc_id, *_ in report) == Counter(
        doc_id for doc_id, *_ in rows
    )
    for doc_id, *counts, digest, spans in report:
        assert counts == expected[doc_id][0]
        assert (
            digest == hashlib.sha256(",".join(expected[doc_id][1]).encode()).hexdigest()
        )
        assert set(expected[doc_id][1]) <= set(spans.split(",")) and bool(spans) == any(
            counts
        )


def test_findings_are_reported_per_row_for_duplicate_and_null_ids(spark, tmp_path):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1)
        for text in (ACCESS_KEY_ID, f"see {ACCESS_KEY_ID}", "clean", None)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.secret_spans(spark, str(tmp_path))
    assert collect_sorted(report_df, "doc_id", "spans") == [
        (doc_id, spans)
        for doc_id in (None, 1)
        for spans in ("", "", "access:0:20", "access:4:24")
    ]


def test_weak_candidates_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"🙂 {ACCESS_KEY_ID} and {BARE_SECRET}": [
            ("access", ACCESS_KEY_ID),
            ("bare_key", BARE_SECRET),
        ],
        f"{ACCESS_KEY_ID} {FILLER} {BARE_SECRET}": [("access", ACCESS_KEY_ID)],
        f"{ACCESS_KEY_ID}\n\n{BARE_SECRET}": [("access", ACCESS_KEY_ID)],
        f"{ACCESS_KEY_ID}\n[other]\n{BARE_SECRET}": [("access", ACCESS_KEY_ID)],
        f"user=tess{' ' * 196}pwd=1234": [("user", "tess"), ("password", "1234")],
        f"user=tess{' ' * 197}pwd=1234": [],
        f"{BARE_SECRET} pwd=1234": [],
        "user: tess, see https://docs.example/start": [],
        "db://tess:n0t-real@db.example:5432/x": [
            ("url_user", "tess"),
            ("url_password", "n0t-real"),
            ("url_host", "db.example:5432"),
        ],
        "Server=db.example;Password=not-a-real-one": [
            ("host", "db.example"),
            ("assign", "not-a-real-one"),
        ],
        "a" * 40: [("hex", "a" * 40)],
    }
    texts = list(cases)
    actual = defaultdict(list)
    findings_df = find_secrets(documents(spark, enumerate(texts)), reach=200)
    for doc_id, start, end, kind in collect_sorted(
        findings_df, "doc_id", "start", "end", "kind"
    ):
        actual[doc_id].append((kind, texts[doc_id][start:end]))
    assert {text: actual[doc_id] for doc_id, text in enumerate(texts)} == cases


def brute_force_linked_findings(text):
    scope_ends = [
        match.end() for match in re.finditer(r"\n(?=\n|\[[^\]\n]+\]\n)", text)
    ]
    candidates = [
        (
            rule,
            *match.span(1),
            sum(scope_end <= match.end() for scope_end in scope_ends),
        )
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.A)
        if len(match[1]) >= rule.min_length
    ]
    for rule, start, end, scope in candidates:
        disjoint = (
            other
            for other, a, b, other_scope in candidates
            if other_scope == scope and (b <= start or a >= end)
        )
        roles = sorted(
            {
                other.role
                for other in disjoint
                if (other.role == SECRET) != (rule.role == SECRET)
            }
        )
        is_covered = any(
            not other.is_weak and a <= start and end <= b
            for other, a, b, _ in candidates
        )
        if not rule.is_weak or (roles and not is_covered):
            yield rule.kind, start, end, roles


def test_linking_within_scope_without_distance_limit_matches_brute_force(spark):
    rng = random.Random(9)
    fragments = [
        ACCESS_KEY_ID,
        BARE_SECRET,
        "user=tess",
        "pwd=1234",
        "host: db.example",
        "token=not-a-real-one",
        FILLER * 9,
    ]
    fragments += ["db://tess:n0t-real@db.example", "\n\n", f"\n[{'long name ' * 12}]\n"]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    findings_df = find_secrets(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *finding)
        for doc_id, text in enumerate(texts)
        for finding in brute_force_linked_findings(text)
    ]
    assert collect_sorted(
        findings_df, "doc_id", "kind", "start", "end", "linked_to"
    ) == sorted(expected)


def test_credential_parts_link_across_long_intervening_values(spark):
    # These keys and tokens are fake test data.
    token = "aws_session_token=" + "Zz9/" * 100
    lines = [
        f"aws_access_key_id={ACCESS_KEY_ID}",
        token,
        f"aws_secret_access_key={BARE_SECRET}",
    ]
    texts = [
        "\n".join(lines),
        "\n".join(reversed(lines)),
        "\n".join([lines[0], *[token] * 5, lines[2]]),
        f"user=tess token={'a' * 5000}{' ' * 189}pwd=1234",
        f"user=tess token={'a' * 5000}{' ' * 190}pwd=1234",
        "\n\n".join(lines),
    ]
    passwords_df = find_secrets(documents(spark, enumerate(texts)), reach=200).where(
        "kind = 'password'"
    )
    actual = {
        row.doc_id: (texts[row.doc_id][row.start : row.end], row.linked_to)
        for row in passwords_df.collect()
    }
    assert actual == {
        doc_id: (value, ["identifier"])
        for doc_id, value in enumerate([BARE_SECRET, BARE_SECRET, BARE_SECRET, "1234"])
    }


def test_detects_url_credentials_of_any_length(spark):
    # These usernames and passwords are fake test data.
    credentials = [
        ("tess", "Z" * 257),
        ("t" * 129, "n0t-real"),
        ("t" * 50_000, "Zz9." * 50_000),
    ]
    texts = [
        f"https://{user}:{password}@pkg.example/simple"
        for user, password in credentials
    ]
    actual = defaultdict(list)
    findings_df = find_secrets(documents(spark, enumerate(texts)))
    for doc_id, start, end, kind in collect_sorted(
        findings_df, "doc_id", "start", "end", "kind"
    ):
        actual[doc_id].append((kind, texts[doc_id][start:end]))
    for doc_id, (user, password) in enumerate(credentials):
        assert actual[doc_id] == [
            ("url_user", user),
            ("url_password", password),
            ("url_host", "pkg.example"),
        ]
