"""End-to-end jobs that run on a folder of tables and return a report.

If no `output` folder is given, they write to scratch space, which is useful for trial runs.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.cohorts import generate
from chartloom.cohorts.definitions import SCREENED_HYPERTENSION, STUDY_COHORTS
from chartloom.conversion.run import Conversion
from chartloom.operators.frames import union_all
from chartloom.plans import cohorts, convert, network, releases, vocabulary
from chartloom.plans.dashboard import run_dashboard, run_plausibility
from chartloom.quality import dashboard, tracing
from chartloom.quality.common import REPORT_DATE
from chartloom.quality.mapping import profile_concept_mapping
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.scratch import new_scratch_path
from chartloom.schemas.fhir import CLINICAL_TYPES
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries
from chartloom.studies import prediction
from chartloom.vocabulary.downloads import Downloads

MID_JANUARY = datetime(2026, 1, 20, tzinfo=UTC)


def convert_to_cdm(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert all deliveries into a complete CDM, and report what was read, written and rejected."""
    cdm = Database.for_output(spark, output)
    return convert.convert(Deliveries.open(spark, folder), Database(spark, folder), cdm)


def convert_and_check(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Convert the deliveries, then run all built-in checks on the written tables."""
    cdm = Database.for_output(spark, output)
    convert.convert(Deliveries.open(spark, folder), Database(spark, folder), cdm)
    return convert.check(cdm, today)["checks"]


def convert_without_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert with no vocabulary at hand, and show that rows and source values survive as concept 0."""
    cdm = Database.for_output(spark, output)
    convert.convert(
        Deliveries.open(spark, folder), convert.open_vocabulary(spark, None), cdm
    )
    return profile_concept_mapping(spark, cdm)


def publish_cdm_releases(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = MID_JANUARY,
) -> DataFrame:
    """Publish two CDM releases and report how each resource changed between them.

    The first covers deliveries received before `cutoff`. The second covers all deliveries and uses the
    vocabulary with the downloads merged in.
    """
    source_db = Database(spark, folder)
    deliveries = Deliveries.open(spark, folder)
    cdm = Database.for_output(spark, output)
    merged_vocab = Database.for_output(spark, None)

    def update_vocab() -> None:
        vocabulary.copy(source_db, merged_vocab)
        vocabulary.merge(Downloads(source_db["vocab_lines"]), merged_vocab)

    run_concurrently(
        spark,
        [
            update_vocab,
            lambda: convert.convert(deliveries.received_before(cutoff), source_db, cdm),
        ],
    )
    old_release = cdm.snapshot.number
    convert.convert(deliveries, merged_vocab, cdm)
    return releases.compare_releases(
        Database(spark, cdm.folder, release=old_release), cdm
    )


def trace_latest_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert the deliveries, then look up the ten most recent events in the written provenance table."""
    cdm = Database.for_output(spark, output)
    convert.convert(Deliveries.open(spark, folder), Database(spark, folder), cdm)
    return tracing.trace(tracing.get_latest_events(cdm), cdm["etl_provenance"])


def load_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the vocabulary downloads and write the valid ones as typed tables."""
    downloads = Downloads(Database(spark, folder)["vocab_lines"])
    return vocabulary.load(downloads, Database.for_output(spark, output)).drop("cause")


def merge_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the downloads into a copy of the stored vocabulary, and count the rows each one inserted."""
    source_db = Database(spark, folder)
    target_db = Database.for_output(spark, output)
    downloads = Downloads(source_db["vocab_lines"])
    run_concurrently(
        spark,
        [partial(vocabulary.copy, source_db, target_db), lambda: downloads.report],
    )
    return vocabulary.merge(downloads, target_db)


def build_cohorts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Generate the three study cohorts into one cohort table and report their sizes."""
    return cohorts.write_cohorts(
        Database(spark, folder), Database.for_output(spark, output), STUDY_COHORTS
    )


def _compute_attrition(
    spark: SparkSession, folder: str, output: str | None, table: str
) -> DataFrame:
    results_db = Database.for_output(spark, output)
    cohort = SCREENED_HYPERTENSION
    cohorts.write_attrition(
        results_db, cohort, generate.find_entry_events(Database(spark, folder), cohort)
    )
    return cohorts.read_results(results_db, table, cohort.cohort_id).drop(
        "cohort_definition_id"
    )


def inclusion_results(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the hypertension entry events by the combination of inclusion rules they satisfy."""
    return _compute_attrition(spark, folder, output, "cohort_inclusion_result")


def inclusion_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count, per inclusion rule, the entry events that satisfy it and those excluded by that rule alone."""
    return _compute_attrition(spark, folder, output, "cohort_inclusion_stats")


def inclusion_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the entry events before and after applying all inclusion rules."""
    return _compute_attrition(spark, folder, output, "cohort_summary_stats")


def _build_dashboard(
    spark: SparkSession, folder: str, output: str | None, today: date
) -> DataFrame:
    results_dir = output or new_scratch_path(spark, "dashboard")
    return run_dashboard(
        spark,
        Database(spark, folder),
        results_dir,
        today,
        [dashboard.LIFETIME_RECORDS_OVERRIDE],
    )


def quality_dashboard(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Run the threshold-based checks, save the results, and report which checks exceed their threshold."""
    return _build_dashboard(spark, folder, output, today).drop("note", "error")


def quality_summary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Summarise the dashboard as totals by status, and failures by category and by check."""
    return dashboard.summarise_results(_build_dashboard(spark, folder, output, today))


def check_concept_plausibility(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate all events against the gender, unit and value plausibility rules, and save the results."""
    cdm = Database(spark, folder)
    results = run_plausibility(
        cdm,
        cdm["plausibility_rules"],
        output or new_scratch_path(spark, "plausibility"),
    )
    return results.drop("category", "tolerance_pct", "note", "error")


def network_study(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the study on the stored tables and the converted deliveries as two sites, and pool their aggregates."""
    source_db = Database(spark, folder)
    results_dir = output or new_scratch_path(spark, "network")

    def run_converted_site() -> None:
        conversion = Conversion.of(
            Deliveries.open(spark, folder), source_db, CLINICAL_TYPES
        )
        network.run_at_site(conversion.study_preview(), "converted", results_dir)

    run_concurrently(
        spark,
        [
            run_converted_site,
            lambda: network.run_at_site(source_db, "stored", results_dir),
        ],
    )
    return network.pool(spark, results_dir)


def validate_model_externally(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the diabetes model, then evaluate it on its holdout set and, without refitting, on the converted CDM."""
    source_db = Database(spark, folder)
    converted_db = Database.for_output(spark, None)
    problem = prediction.DIABETES_IN_FIVE_YEARS
    results_dir = output or new_scratch_path(spark, "validation")
    model_path = f"{results_dir}/model"
    setup_tasks = [
        partial(prediction.train, source_db, problem, model_path),
        partial(
            convert.convert, Deliveries.open(spark, folder), source_db, converted_db
        ),
    ]
    run_concurrently(spark, setup_tasks)
    validation_tasks = [
        partial(
            prediction.validate,
            source_db,
            problem,
            model_path,
            "stored",
            results_dir,
            at_home=True,
        ),
        partial(
            prediction.validate,
            converted_db,
            problem,
            model_path,
            "converted",
            results_dir,
        ),
    ]
    return union_all(run_concurrently(spark, validation_tasks))
