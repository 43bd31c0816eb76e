"""Detect credentials in text by matching patterns and linking the parts of multi-part credentials.

Some strings are recognisable as secrets from their format alone (strong findings). Others, such as a username,
a short password, 40 random letters or a host, are inconclusive in isolation. These weak candidates are reported
only if a complementary part occurs in the same scope: a secret needs an identifier or an endpoint, and an
identifier or endpoint needs a secret.

Only built-in Spark SQL functions are used. Texts are read once, and only match positions are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom.functions.literals import literal, is_in, translate
from chartloom.operators.frames import exprs
from chartloom.runtime.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of credential part.

    The part is capture group 1 of `pattern`, which must end where the match ends. Matches are leftmost and
    non-overlapping; those whose part is shorter than `min_length` are then dropped. `hints` act as a pre-filter:
    every match must contain one of these substrings, so texts with none of them are skipped.
    """

    kind: str
    role: str
    pattern: str
    hints: tuple[str, ...] = ()
    min_length: int = 1
    is_weak: bool = True


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


_ASSIGNMENT_OPERATORS = (":", "=")
# Neither pattern matches a slash, so neither scans past the next "://". Matching stays linear with no length limit.
_URL_USER = r"[^\s:/@]++"
_URL_PASSWORD = r"[^\s/@]++"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_BASE64 = "[A-Za-z0-9+/]"

RULES = (
    SecretRule(
        "assign",
        SECRET,
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        _ASSIGNMENT_OPERATORS,
        min_length=8,
        is_weak=False,
    ),
    SecretRule(
        "access", IDENTIFIER, "(AKIA[A-Z0-9]+)", ("AKIA",), min_length=16, is_weak=False
    ),
    SecretRule("hex", SECRET, "([0-9a-f]{32,})", is_weak=False),
    SecretRule(
        "user",
        IDENTIFIER,
        _assignment_pattern(
            "(?<![a-z])(?:user(?:_?name|.?id)?|uid|login|client_?id|account_?(?:name|sid)|access_?key_?id)",
            "[A-Za-z0-9_.@-]+",
        ),
        _ASSIGNMENT_OPERATORS,
        min_length=2,
    ),
    SecretRule(
        "url_user", IDENTIFIER, f"://({_URL_USER})(?=:{_URL_PASSWORD}@)", ("://",)
    ),
    SecretRule(
        "password",
        SECRET,
        _assignment_pattern(
            "(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret(?:_?access)?(?:_?key)?|account_?key)",
            r"""[^\s"',;]+""",
        ),
        _ASSIGNMENT_OPERATORS,
        min_length=4,
    ),
    SecretRule(
        "url_password", SECRET, f"://{_URL_USER}:({_URL_PASSWORD})(?=@)", ("://",)
    ),
    SecretRule("bare_key", SECRET, f"(?<!{_BASE64})({_BASE64}{{40}})(?!{_BASE64})"),
    SecretRule(
        "url_host",
        ENDPOINT,
        f"://(?:{_URL_USER}(?::{_URL_PASSWORD})?@)?({_HOST})",
        ("://",),
    ),
    SecretRule(
        "host",
        ENDPOINT,
        _assignment_pattern(
            "(?<![a-z])(?:host(?:name)?|server|endpoint)", f"(?>{_HOST})(?!://)"
        ),
        _ASSIGNMENT_OPERATORS,
    ),
)

# A scope ends at a blank line, a line of dashes or a [section] header.
_SCOPE_END_RULE = SecretRule(
    "scope_end", "", r"(\n)(?=[ \t]*(?:\r?\n|---|\[[^\]\n]++\][ \t]*\r?\n))"
)

_TEXT_KEY = "doc_id, text_hash"


def _rule_matches_sql(rule: SecretRule) -> str:
    """Build SQL for an array of matches: kind, index, end offset from the previous match, match and part lengths."""
    pattern = literal(rule.pattern)
    has_hint = (
        " OR ".join(f"contains(text, {literal(hint)})" for hint in rule.hints) or "true"
    )
    matches, captures = (
        f"regexp_extract_all(text, {pattern}, {group})" for group in (0, 1)
    )
    lengths = f"zip_with({matches}, {captures}, (hit, part) -> struct(length(hit) AS hit, length(part) AS part))"
    offsets = f"zip_with(split(text, {pattern}), {lengths}, (gap, n) -> struct(length(gap) + n.hit step, n))"
    indexed = f"transform({offsets}, (m, no) -> struct({literal(rule.kind)} AS kind, no, m.step, m.n))"
    return f"if(({has_hint}) AND text RLIKE {pattern}, {indexed}, array())"


def _find_candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return (scope, doc_id, kind, role, is_weak, match_start, start, end) for each match that meets `min_length`."""
    matches = docs.selectExpr(
        "doc_id", "text", f"concat({', '.join(map(_rule_matches_sql, rules))}) AS found"
    )
    with_scope_ends = f"if(size(found) > 0, concat(found, {_rule_matches_sql(_SCOPE_END_RULE)}), found)"
    min_length = translate("kind", {rule.kind: rule.min_length for rule in rules})
    scope_no = f"count_if(kind = '{_SCOPE_END_RULE.kind}') OVER (PARTITION BY {_TEXT_KEY} ORDER BY end)"
    return (
        matches.selectExpr(
            "doc_id", "xxhash64(text) AS text_hash", f"{with_scope_ends} AS found"
        )
        .selectExpr(
            "doc_id", "text_hash", "inline_outer(found) AS (kind, no, step, length)"
        )
        .where("step IS NOT NULL")
        .distinct()
        .repartition("doc_id", "text_hash")
        .selectExpr(
            "*", f"sum(step) OVER (PARTITION BY {_TEXT_KEY}, kind ORDER BY no) AS end"
        )
        .selectExpr("*", f"{scope_no} AS scope_no")
        .where(f"length.part >= {min_length}")
        .selectExpr(
            f"struct({_TEXT_KEY}, scope_no) AS scope",
            "doc_id",
            "kind",
            f"{translate('kind', {rule.kind: rule.role for rule in rules})} AS role",
            f"{is_in('kind', [rule.kind for rule in rules if rule.is_weak])} AS is_weak",
            "end - length.hit AS match_start",
            "end - length.part AS start",
            "end",
        )
    )


def _with_complementary_roles(candidates: DataFrame, reach: int | None) -> DataFrame:
    """Add the complementary roles within `reach` of each candidate, and whether a strong finding covers it.

    The `place` column counts only preceding characters outside any candidate, so long values add no distance.
    A sweep line over the span endpoints finds the nearest candidate of each role on either side, so a scope
    with many matches costs no more than a sort. Overlapping candidates are not linked to each other.
    """
    window_spec = "PARTITION BY scope ORDER BY start"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    edges = (
        candidates.selectExpr(
            "*",
            f"greatest(start - {prev_max_end}, 0) AS gap",
            f"end <= max(if(is_weak, -1, end)) OVER ({window_spec}) AS is_covered",
        )
        .selectExpr("*", f"sum(gap) OVER ({window_spec}) AS place")
        .selectExpr("*", "stack(2, start, true, end, false) AS (edge, opens)")
    )

    def build_link_sql(role: str) -> str:
        sweep_window = "OVER (PARTITION BY scope ORDER BY edge {0}, opens {0})".format
        prev_position = (
            f"max(if(role = '{role}' AND NOT opens, place, NULL)) {sweep_window('ASC')}"
        )
        next_position = (
            f"min(if(role = '{role}' AND opens, place, NULL)) {sweep_window('DESC')}"
        )
        distance = f"if(opens, place - {prev_position}, {next_position} - place)"
        is_near = (
            f"{distance} IS NOT NULL"
            if reach is None
            else f"{distance} <= {int(reach)}"
        )
        return (
            f"if((role = '{SECRET}') <> {role == SECRET} AND {is_near}, '{role}', NULL)"
        )

    return (
        edges.selectExpr(
            "*",
            f"array({', '.join(map(build_link_sql, (IDENTIFIER, SECRET, ENDPOINT)))}) AS roles",
        )
        .groupBy(*candidates.columns, "is_covered")
        .agg(
            *exprs(
                "sort_array(array_distinct(array_compact(flatten(collect_list(roles))))) AS linked_to"
            )
        )
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, reach: int | None = None
) -> DataFrame:
    """Return one (doc_id, text_hash, kind, role, match_start, start, end, is_weak, linked_to) row per finding.

    Offsets are zero-based code points and `end` is exclusive. The credential part begins at `start`; the full
    match, including any prefix such as the assigned variable name, begins at `match_start`. `linked_to` lists
    the roles of complementary parts in the same scope, limited to those at most `reach` unmatched characters
    away if `reach` is set. Strong findings are always reported. Weak findings are reported only if they are
    linked and not covered by a strong finding. Findings of different kinds may overlap or share a start offset.
    `text_hash` is the text's `xxhash64`, which distinguishes texts with the same id or a null id.

    Texts are scanned in full regardless of length. Null texts, empty texts and empty input yield no findings.
    Duplicate rows are reported once, and null ids are preserved. Other columns are ignored.
    """
    candidates = materialize(_find_candidates(docs, rules), "credential-parts")
    findings = _with_complementary_roles(candidates, reach).where(
        "NOT is_weak OR (size(linked_to) > 0 AND NOT is_covered)"
    )
    finding_columns = (
        "kind",
        "role",
        "match_start",
        "start",
        "end",
        "is_weak",
        "linked_to",
    )
    return findings.select("doc_id", "scope.text_hash", *finding_columns)
