"""Schemas for the report tables that jobs write alongside the CDM tables."""

_REJECT_COLUMNS = {
    "file_path": "string",
    "pos": "bigint",
    "resource_type": "string",
    "source_id": "string",
    "reason": "string",
}
_ISSUE_COLUMNS = {"issue": "string", "detail": "string", "n": "bigint"}

# Written by a conversion.
LOAD_COLUMNS = {
    "etl_summary": {"section": "string", "name": "string", "n": "bigint"},
    "etl_rejects": _REJECT_COLUMNS,
    "etl_issues": _ISSUE_COLUMNS,
}

# Written by the data quality checks on a converted database.
FINDING_COLUMNS = {
    "etl_checks": {
        "check_name": "string",
        "category": "string",
        "violations": "bigint",
        "passed": "boolean",
    },
    "etl_unmapped_rates": {
        "field": "string",
        "unmapped": "bigint",
        "total": "bigint",
        "pct": "double",
    },
    "etl_first_rejects": {**_REJECT_COLUMNS, "total": "bigint"},
    "etl_top_issues": _ISSUE_COLUMNS,
}

_COHORT_MODE_COLUMNS = {"cohort_definition_id": "int", "mode_id": "int"}
_TOTAL_COLUMNS = {"base_count": "bigint", "final_count": "bigint"}
_RULE_STATS_COLUMNS = {
    "rule_sequence": "int",
    "person_count": "bigint",
    "gain_count": "bigint",
}

# Written for each cohort that has inclusion rules.
STATISTICS_COLUMNS = {
    "cohort_inclusion_result": {
        **_COHORT_MODE_COLUMNS,
        "rule_mask": "bigint",
        "person_count": "bigint",
    },
    "cohort_inclusion_stats": {
        **_COHORT_MODE_COLUMNS,
        **_RULE_STATS_COLUMNS,
        **_TOTAL_COLUMNS,
    },
    "cohort_summary_stats": {**_COHORT_MODE_COLUMNS, **_TOTAL_COLUMNS},
}

REPORT_COLUMNS = {**LOAD_COLUMNS, **FINDING_COLUMNS, **STATISTICS_COLUMNS}
