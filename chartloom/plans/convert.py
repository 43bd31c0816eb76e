"""Convert deliveries into a complete CDM database and run data quality checks on the output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from chartloom.conversion.issues import get_top_issues
from chartloom.conversion.ledger import (
    ClassifiedRecords,
    get_first_rejects,
    build_health_system_tables,
)
from chartloom.conversion.refresh import (
    FINGERPRINTS_TABLE,
    extract_records_incrementally,
    fingerprints,
)
from chartloom.conversion.run import Conversion
from chartloom.derived import eras, periods
from chartloom.functions.literals import literal, is_in
from chartloom.operators.frames import exprs, literal_table, union_all
from chartloom.quality import builtin
from chartloom.quality.mapping import unmapped_rates
from chartloom.runtime.concurrency import run_concurrently
from chartloom.schemas.cdm import CDM_COLUMNS, EVENT_TABLES
from chartloom.schemas.concepts import CDM_VERSION_5_4
from chartloom.schemas.fhir import MAPPED_TYPES
from chartloom.schemas.reports import FINDING_COLUMNS, LOAD_COLUMNS, STATISTICS_COLUMNS
from chartloom.schemas.vocabulary import CORE_TABLES, VOCABULARY_COLUMNS
from chartloom.sources.database import (
    Database,
    DraftRelease,
    Tables,
    empty_table,
    get_table_or_empty,
)
from chartloom.sources.deliveries import Deliveries

log = logging.getLogger(__name__)

# CDM tables populated from the deliveries.
POPULATED_TABLES = (
    "person",
    "location",
    "care_site",
    "provider",
    *(table.name for table in EVENT_TABLES),
    "observation_period",
    "drug_era",
    "condition_era",
    "etl_provenance",
)
_COPIED_TABLES = (*VOCABULARY_COLUMNS, "drug_strength")

# Aggregate expressions that count input resources per mapped type.
INPUT_COUNT_EXPRS = tuple(
    f"count_if({is_in('resource_type', [name])}) AS {name}" for name in MAPPED_TYPES
)

# The remaining summary metrics, as (section, metric name, table, aggregate expression).
_TABLE_COUNTS = (
    *(("written", name, name, "count(*)") for name in POPULATED_TABLES),
    ("total", "files", "etl_files", "count(*)"),
    ("total", "rejected", "etl_rejects", "count(*)"),
    ("total", "ingredient_pairs", "drug_era", "coalesce(sum(drug_exposure_count), 0)"),
)


@dataclass(frozen=True)
class Release:
    """Source details and load time of a release, recorded in `cdm_source` and the provenance table."""

    name: str = "FHIR R4 deliveries"
    abbreviation: str = "FHIR"
    holder: str = "unknown"
    description: str | None = None
    documentation_reference: str | None = None
    etl_reference: str | None = None
    loaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def open_vocabulary(spark: SparkSession, folder: str | None) -> Tables:
    """Open the vocabulary tables in `folder`. Only warns if they are missing, as conversion can run without them."""
    vocabulary = Database(spark, folder) if folder else {}
    if "concept" not in vocabulary:
        location = f"at {folder}" if folder else "given"
        log.warning(
            "no vocabulary %s: every code will load as concept 0, with its source value kept",
            location,
        )
    return vocabulary


def build_cdm_source(
    spark: SparkSession, vocabulary: Tables, release: Release
) -> DataFrame:
    """Build the single-row `cdm_source` table, which downstream tools read for the CDM and vocabulary versions."""
    versions_df = get_table_or_empty(spark, vocabulary, "vocabulary").where(
        "vocabulary_id = 'None'"
    )
    return versions_df.selectExpr(
        f"{literal(release.name)} AS cdm_source_name",
        f"{literal(release.abbreviation)} AS cdm_source_abbreviation",
        f"{literal(release.holder)} AS cdm_holder",
        f"string({literal(release.description)}) AS source_description",
        f"string({literal(release.documentation_reference)}) AS source_documentation_reference",
        f"string({literal(release.etl_reference)}) AS cdm_etl_reference",
        f"{literal(release.loaded_at.date())} AS source_release_date",
        f"{literal(release.loaded_at.date())} AS cdm_release_date",
        "'CDM v5.4' AS cdm_version",
        f"{CDM_VERSION_5_4}L AS cdm_version_concept_id",
        "coalesce(max(vocabulary_version), 'unknown') AS vocabulary_version",
    )


def _build_supporting_tables(
    output: Database, vocabulary: Tables, release: Release
) -> dict[str, DataFrame]:
    """Build the tables of the next CDM release that are not populated from the deliveries.

    Tables without a source are written empty, since downstream tools treat a missing table as an error. The same
    applies to vocabulary tables from a previous release that the current vocabulary lacks.
    """
    provided_names = [name for name in _COPIED_TABLES if name in vocabulary]
    existing_names = [name for name in _COPIED_TABLES if name in output]
    empty_names = {*CDM_COLUMNS, *CORE_TABLES, *existing_names} - {
        *POPULATED_TABLES,
        *provided_names,
        "cdm_source",
    }
    tables = {name: empty_table(output.spark, name) for name in sorted(empty_names)}
    if not output.is_same_as(vocabulary):
        tables |= {name: vocabulary[name] for name in provided_names}
    return tables | {"cdm_source": build_cdm_source(output.spark, vocabulary, release)}


def build_audit_tables(
    classified: ClassifiedRecords, release: Release
) -> dict[str, DataFrame]:
    """Build the audit tables: provenance, assigned row ids, rejected records with reasons, and issue counts."""
    return {
        "etl_provenance": classified.provenance(release.loaded_at),
        "etl_row_ids": classified.row_ids(),
        "etl_rejects": classified.rejects(),
        "etl_issues": classified.issues(),
    }


class _CountingDraft(DraftRelease):
    """A draft release that collects the summary `counts` as observed metrics on write, avoiding a second scan."""

    def __init__(self, target: Database):
        super().__init__(target)
        self.counts: dict[str, int] = {}

    def write(
        self, name: str, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        metric_exprs = [
            f"{aggregate} AS {metric}"
            for _, metric, table, aggregate in _TABLE_COUNTS
            if table == name
        ]
        if not metric_exprs:
            return super().write(name, rows, split_by)
        observation = Observation()
        written_df = super().write(
            name, rows.observe(observation, *exprs(*metric_exprs)), split_by
        )
        self.counts.update(observation.get)
        return written_df


def _write_summary(draft: _CountingDraft, seen: Mapping[str, int]) -> DataFrame:
    """Write `etl_summary` (section, name, n): resources 'seen' per type, rows 'written' per table, and totals."""
    summary_rows = [
        *(("seen", name, seen[name]) for name in MAPPED_TYPES),
        *((section, name, draft.counts[name]) for section, name, *_ in _TABLE_COUNTS),
    ]
    return draft.write(
        "etl_summary",
        literal_table(draft.spark, summary_rows, LOAD_COLUMNS["etl_summary"]),
    )


def _write_clinical(conversion: Conversion, output: Database, release: Release) -> None:
    classified = conversion.ledger()
    cdm = classified.clinical_tables()
    drugs = cdm["drug_exposure"]
    conditions = cdm["condition_occurrence"]
    derived_tables = {
        "drug_era": lambda: eras.build_drug_era_table(
            eras.compute_drug_eras(drugs, conversion.vocabulary)
        ),
        "condition_era": lambda: eras.build_condition_era_table(
            eras.compute_condition_eras(conditions)
        ),
        "observation_period": lambda: periods.infer_periods(cdm),
    }
    output.write_all(derived_tables | build_audit_tables(classified, release) | cdm)


def _write_converted(
    deliveries: Deliveries,
    vocabulary: Tables,
    release: Release,
    earlier: Database,
    draft: DraftRelease,
) -> Mapping[str, int]:
    records = extract_records_incrementally(
        deliveries, draft.write(FINGERPRINTS_TABLE, fingerprints(deliveries)), earlier
    )
    observation = Observation()
    observed_df = records.observe(observation, *exprs(*INPUT_COUNT_EXPRS))
    conversion = Conversion(
        draft.write("etl_records", observed_df, split_by=["kind"]), vocabulary
    )
    entities = conversion.entities
    concept = conversion.vocabulary["concept"]
    write_tasks = [
        lambda: _write_clinical(conversion, draft, release),
        lambda: draft.write_all(build_health_system_tables(entities, concept)),
        lambda: draft.write("etl_files", deliveries.source_paths()),
    ]
    run_concurrently(draft.spark, write_tasks)
    return observation.get


def _describe_vocabulary_origin(vocabulary: Tables) -> str:
    if not isinstance(vocabulary, Database):
        return ""
    return f", with release {vocabulary.snapshot.number} of the vocabulary {vocabulary.folder}"


def publish_release(
    output: Database,
    vocabulary: Tables,
    release: Release,
    write_records: Callable[[DraftRelease], Mapping[str, int]],
) -> DataFrame:
    """Stage a complete CDM, publish it as the next release of `output`, and return its summary.

    `write_records` writes the tables populated from deliveries and returns the results of `INPUT_COUNT_EXPRS`.
    Readers see the previous release until the new one is published, so a failed job does not affect them.
    """
    with _CountingDraft(output) as draft:
        write_tasks = [
            partial(write_records, draft),
            lambda: draft.write_all(
                _build_supporting_tables(output, vocabulary, release)
            ),
        ]
        input_counts, _ = run_concurrently(output.spark, write_tasks)
        summary_df = _write_summary(draft, input_counts)
        stale_tables = (*STATISTICS_COLUMNS, *FINDING_COLUMNS, FINGERPRINTS_TABLE)
        draft.publish(
            release.name + _describe_vocabulary_origin(vocabulary),
            outdated=stale_tables,
        )
    return summary_df


def convert(
    deliveries: Deliveries,
    vocabulary: Tables,
    output: Database,
    release: Release | None = None,
) -> DataFrame:
    """Convert `deliveries`, publish the result as the next release of `output`, and return its summary.

    Besides the CDM and vocabulary tables, the release contains `etl_provenance`, `etl_rejects`, `etl_issues` and
    `etl_summary`, plus the initial state for incremental updates: `etl_files`, `etl_records` and `etl_row_ids`.
    The next release uses `etl_fingerprints` to skip parsing unchanged files. Reference resolution, code mapping
    and id assignment still run again for their records.
    """
    release = release or Release()
    write_records = partial(_write_converted, deliveries, vocabulary, release, output)
    return publish_release(output, vocabulary, release, write_records)


def check(output: Database, today: date) -> dict[str, DataFrame]:
    """Run the built-in checks on a converted database, save the results to it, and return the report tables."""
    spark = output.spark
    violations_df = builtin.violations(spark, output, builtin.all_checks(output, today))
    output.write_all(
        {
            "etl_checks": violations_df.selectExpr("*", "violations = 0 AS passed"),
            "etl_unmapped_rates": lambda: unmapped_rates(spark, output),
            "etl_first_rejects": get_first_rejects(output["etl_rejects"]),
            "etl_top_issues": get_top_issues(output["etl_issues"]),
        }
    )
    return {
        "load summary": output["etl_summary"].orderBy("section", "name"),
        "first rejects": output["etl_first_rejects"],
        "most frequent issues": output["etl_top_issues"],
        "unmapped rates": output["etl_unmapped_rates"].orderBy("field"),
        "checks": output["etl_checks"],
    }
