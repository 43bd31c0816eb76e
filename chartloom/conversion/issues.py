"""Count non-fatal data quality issues in loaded rows, such as defaulted, rerouted or unmapped values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from chartloom.conversion.entities import resolve_gender
from chartloom.conversion.facts import DEFAULT_TABLE
from chartloom.functions.literals import stack
from chartloom.operators.frames import exprs


@dataclass(frozen=True)
class Issue:
    """A data quality issue reported for rows matching `condition`, grouped by the `details` columns."""

    name: str
    condition: str
    details: tuple[str, ...] = ()


_IS_PERSON = "destination = 'person'"
_IS_GENDER_UNMAPPED = f"{_IS_PERSON} AND gender_concept_id = 0"
_GENDER_DETAIL_COLUMNS = ("gender_source_value",)

ENTITY_ISSUES = (
    Issue("gender_absent", f"{_IS_GENDER_UNMAPPED} AND gender_source_value IS NULL"),
    Issue(
        "gender_not_in_vocabulary",
        f"{_IS_GENDER_UNMAPPED} AND named_gender IS NOT NULL",
        _GENDER_DETAIL_COLUMNS,
    ),
    Issue(
        "gender_unmapped",
        f"{_IS_PERSON} AND named_gender IS NULL AND gender_source_value IS NOT NULL",
        _GENDER_DETAIL_COLUMNS,
    ),
    Issue("birth_year_only", f"{_IS_PERSON} AND length(birth_text) = 4"),
    Issue("birth_day_missing", f"{_IS_PERSON} AND length(birth_text) = 7"),
    Issue("race_absent", f"{_IS_PERSON} AND race_source_value IS NULL"),
    Issue("ethnicity_absent", f"{_IS_PERSON} AND ethnicity_source_value IS NULL"),
    Issue(
        "provider_gender_unmapped",
        "destination = 'provider' AND gender_concept_id = 0 AND gender_source_value <> ''",
        _GENDER_DETAIL_COLUMNS,
    ),
)

VISIT_ISSUES = (
    Issue("visit_end_defaulted", "end_date IS NULL"),
    Issue("visit_class_unmapped", "concept_id = 0", ("source_value",)),
)

FACT_ISSUES = (
    Issue("unknown_code_system", "outcome = 'unknown_code_system'", ("code_system",)),
    Issue(
        "code_not_found",
        "outcome = 'code_not_found'",
        ("vocabulary_id", "source_value"),
    ),
    Issue(
        "no_standard_target", "outcome = 'no_standard_target'", ("source_concept_id",)
    ),
    Issue(
        "mapped_to_standard",
        "outcome = 'mapped_to_standard'",
        ("source_concept_id", "resolved_concept_id"),
    ),
    Issue(
        "domain_refused",
        "concept_id <> resolved_concept_id",
        ("resolved_concept_id", "domain_id"),
    ),
    Issue(
        "rerouted",
        f"resource_type IN ('Condition', 'Procedure') AND destination <> {DEFAULT_TABLE}",
        ("destination",),
    ),
    Issue("drug_duration_unknown", "resource_type = 'MedicationRequest'"),
    Issue("device_date_is_manufacture", "resource_type = 'Device'"),
    # The actual onset may be much earlier than the recorded date used as a fallback.
    Issue("onset_from_recorded_date", "start_is_fallback"),
)


def count_issues(df: DataFrame, issues: tuple[Issue, ...]) -> DataFrame:
    """Return (issue, detail, n) counts for non-rejected rows. Detail values are colon-separated."""

    def build_issue_expr(issue: Issue) -> str:
        detail_args = "".join(
            f", coalesce(string({column}), '')" for column in issue.details
        )
        return f"'{issue.name}', CASE WHEN {issue.condition} THEN concat_ws(':'{detail_args}) END"

    return (
        df.where("reason IS NULL")
        .where(" OR ".join(f"({issue.condition})" for issue in issues))
        .selectExpr(
            stack([build_issue_expr(issue) for issue in issues], "issue, detail")
        )
        .where("detail IS NOT NULL")
        .groupBy("issue", "detail")
        .agg(*exprs("count(*) AS n"))
    )


def count_entity_issues(
    entities: DataFrame, visits: DataFrame, concept: DataFrame
) -> DataFrame:
    """Count the issues for persons, providers and visits."""
    entity_counts = count_issues(resolve_gender(entities, concept), ENTITY_ISSUES)
    return entity_counts.union(count_issues(visits, VISIT_ISSUES))


def get_top_issues(issue_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent issues."""
    return issue_counts.orderBy(desc("n"), "issue", "detail").limit(k)
