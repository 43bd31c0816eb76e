"""Track the outcome of every input resource and derive the output tables and audit reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.conversion import issues
from chartloom.conversion.entities import (
    build_care_site_table,
    build_location_table,
    assign_location_ids,
    build_person_table,
    build_provider_table,
)
from chartloom.conversion.facts import build_fact_table
from chartloom.conversion.records import LINEAGE_COLUMNS
from chartloom.conversion.resources import LOAD_ORDER
from chartloom.conversion.visits import build_visit_table
from chartloom.functions.dates import timestamp_literal
from chartloom.functions.text import base_name
from chartloom.operators.frames import exprs, union_all
from chartloom.schemas.cdm import FACT_TABLES


@dataclass(frozen=True)
class ClassifiedRecords:
    """Records by kind, each with one `destination`: a table, 'rejected', 'duplicate' or 'ignored'."""

    entities: DataFrame
    visits: DataFrame
    facts: DataFrame
    others: DataFrame
    concept: DataFrame

    def outcomes(self) -> DataFrame:
        dfs = (self.entities, self.visits, self.facts, self.others)
        return union_all(
            df.select(*LINEAGE_COLUMNS, "destination", "reason") for df in dfs
        )

    def rejects(self) -> DataFrame:
        """Return every rejected record with its source position and the first applicable reject reason."""
        rejected = self.outcomes().where("reason IS NOT NULL")
        return rejected.selectExpr(
            *LOAD_ORDER,
            "resource_type",
            "coalesce(resource_id, '?') AS source_id",
            "reason",
        )

    def routing(self) -> DataFrame:
        """Return (resource_type, destination, n) counts, excluding malformed input."""
        return (
            self.outcomes()
            .where("reason IS DISTINCT FROM 'malformed'")
            .groupBy(
                *exprs("coalesce(resource_type, '?') AS resource_type", "destination")
            )
            .agg(*exprs("count(*) AS n"))
        )

    def by_file(self, paths: DataFrame) -> DataFrame:
        """Return resource and outcome counts for each file in `paths`, including empty files."""
        is_resource = "destination IS NOT NULL AND reason IS DISTINCT FROM 'malformed'"
        predicates = {
            "malformed": "reason = 'malformed'",
            "resources": is_resource,
            "loaded": "destination NOT IN ('rejected', 'duplicate', 'ignored')",
            "rejected": "reason <> 'malformed'",
            "duplicates": "destination = 'duplicate'",
            "ignored": "destination = 'ignored'",
        }
        grouped = union_all([self.outcomes(), paths]).groupBy("file_path")
        return grouped.agg(
            *exprs(
                *(
                    f"count_if({predicate}) AS {name}"
                    for name, predicate in predicates.items()
                )
            )
        )

    def row_ids(self) -> DataFrame:
        """Return the lineage columns, `destination` and `row_id` of every loaded row."""
        dfs = (self.entities, self.visits, self.facts)
        combined = union_all(
            df.select(*LINEAGE_COLUMNS, "destination", "row_id") for df in dfs
        )
        return combined.where("destination NOT IN ('rejected', 'duplicate')")

    def provenance(self, loaded_at: datetime | None = None) -> DataFrame:
        """Return the source file and resource of every loaded row, plus the load timestamp if given."""
        timestamp_exprs = (
            [f"{timestamp_literal(loaded_at)} AS loaded_at"] if loaded_at else []
        )
        return self.row_ids().selectExpr(
            "destination AS cdm_table",
            "row_id AS cdm_pk",
            f"{base_name('file_path')} AS source_file",
            "resource_type AS source_resource",
            "coalesce(resource_id, '<no id>') AS source_id",
            *timestamp_exprs,
        )

    def issues(self) -> DataFrame:
        """Return (issue, detail, n) counts for all data quality issues in loaded rows."""
        fact_counts = issues.count_issues(self.facts, issues.FACT_ISSUES)
        return issues.count_entity_issues(
            self.entities, self.visits, self.concept
        ).union(fact_counts)

    def clinical_tables(self) -> dict[str, DataFrame]:
        """Build `person`, `visit_occurrence` and the six fact tables."""
        return {
            "person": build_person_table(self.entities, self.concept),
            "visit_occurrence": build_visit_table(self.visits),
            **{
                table.name: build_fact_table(self.facts, table) for table in FACT_TABLES
            },
        }


def build_health_system_tables(
    entities: DataFrame, concept: DataFrame
) -> dict[str, DataFrame]:
    """Build the `location`, `care_site` and `provider` tables."""
    addresses = assign_location_ids(entities)
    return {
        "location": build_location_table(addresses),
        "care_site": build_care_site_table(entities, addresses),
        "provider": build_provider_table(entities, concept),
    }


def classify_other_records(records: DataFrame) -> DataFrame:
    """Mark malformed input as rejected and resources of unmapped types as ignored."""
    others = records.where("kind = 'other'")
    return others.selectExpr(
        *LINEAGE_COLUMNS,
        "if(fault IS NULL, 'ignored', 'rejected') AS destination",
        "fault AS reason",
    )


def get_first_rejects(rejects: DataFrame, k: int = 8) -> DataFrame:
    """Return the first `k` rejects in load order, each with the `total` reject count."""
    return (
        rejects.orderBy(*LOAD_ORDER)
        .limit(k)
        .withColumn("total", rejects.groupBy().count().scalar())
    )
