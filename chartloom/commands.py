"""CLI command handlers. Each prints a report and returns True on success or False if it finds a problem."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.cohorts.definitions import COHORTS_BY_NAME
from chartloom.exports.audits import census, search_completeness
from chartloom.exports.bulk import export_by_type
from chartloom.exports.bundles import export_bundles, read_type_counts
from chartloom.exports.extraction import extract_bundles
from chartloom.functions.literals import to_ddl
from chartloom.operators.frames import literal_table
from chartloom.plans import convert as conversion
from chartloom.plans import network, vocabulary
from chartloom.plans.cohorts import write_cohorts
from chartloom.plans.dashboard import run_catalogue, run_dashboard, run_plausibility
from chartloom.plans.deliveries import (
    ingest_new_files,
    reconcile_exports,
    stage_resources,
)
from chartloom.plans.incremental import IncrementalCdm
from chartloom.plans.releases import (
    compare_releases,
    list_release_folders,
    restore_release,
    summarise_changes,
)
from chartloom.quality import tracing
from chartloom.quality.dashboard import (
    LIFETIME_RECORDS_OVERRIDE,
    read_overrides,
    summarise_results,
)
from chartloom.quality.descriptions import CHECK_DESCRIPTIONS
from chartloom.queries import discover_queries
from chartloom.schemas.settings import SETTING_COLUMNS
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries
from chartloom.streaming import derived, landing
from chartloom.studies import distributions, prediction
from chartloom.studies.effect import EffectQuestion, MatchedStudy
from chartloom.studies.risk_model import RiskModel
from chartloom.vocabulary.downloads import Downloads
from chartloom.vocabulary.profile import get_largest_vocabularies

STREAM_JOBS = {
    "ingest": landing.ResourceIngestionJob,
    "current-resources": landing.LatestResourceJob,
    "late-patients": landing.PendingFactJob,
    "unmapped-rates": landing.UnmappedRateJob,
    "periods": derived.ObservationPeriodJob,
    "drug-eras": derived.DrugEraJob,
}

_MAX_PREVIEW_ROWS = 50


def _print_preview(title: str, rows: DataFrame) -> None:
    """Print up to `_MAX_PREVIEW_ROWS` rows. Use for reports that are saved in full or known to fit the limit."""
    print(f"== {title}")
    rows.show(_MAX_PREVIEW_ROWS, truncate=False)


def _print_report(title: str, rows: DataFrame) -> None:
    """Print all rows, fetching one partition at a time to the driver."""
    print(f"== {title}")
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def _release_from_args(args: Namespace) -> conversion.Release:
    references = (args.documentation_reference, args.etl_reference)
    return conversion.Release(
        args.name, args.abbreviation, args.holder, args.description, *references
    )


def convert(spark: SparkSession, args: Namespace) -> bool:
    """Convert deliveries into the next release of a CDM database, then run the built-in checks."""
    vocab = conversion.open_vocabulary(spark, args.vocabulary)
    conversion.convert(
        Deliveries.open(spark, args.source),
        vocab,
        Database(spark, args.cdm),
        _release_from_args(args),
    )
    return check(spark, args)


def check(spark: SparkSession, args: Namespace) -> bool:
    """Summarise a converted database and run the built-in data quality checks."""
    report = conversion.check(Database(spark, args.cdm), args.today)
    for title, rows in report.items():
        _print_preview(title, rows)
    failed_checks = report["checks"].where("NOT passed").collect()
    for row in failed_checks:
        print(
            f"{row.check_name} has {row.violations} violations. {CHECK_DESCRIPTIONS[row.check_name]}"
        )
    print(
        f"FAIL: {len(failed_checks)} checks have violations"
        if failed_checks
        else "PASS"
    )
    return not failed_checks


def update(spark: SparkSession, args: Namespace) -> bool:
    """Incrementally update a CDM with newly landed files."""
    vocab = conversion.open_vocabulary(spark, args.vocabulary or args.start_from)
    cdm = IncrementalCdm(spark, args.state, vocab, args.shelves)
    if args.start_from and not cdm.files.batches():
        cdm.adopt(Database(spark, args.start_from))
    if cdm.update(Deliveries.open(spark, args.source, seen=cdm.files.read())):
        latest_update = cdm.history().where(f"update = {len(cdm.files.batches())}")
        _print_preview("this update", latest_update.orderBy("destination"))
    else:
        print("no new files")
    if args.publish:
        cdm.publish(Database(spark, args.publish), _release_from_args(args))
    return True


def releases(spark: SparkSession, args: Namespace) -> bool:
    """List the releases of a CDM or vocabulary and show which folders the latest release depends on."""
    _print_report("releases", list_release_folders(Database(spark, args.tables)))
    return True


def restore(spark: SparkSession, args: Namespace) -> bool:
    """Roll back a CDM or vocabulary to an earlier release."""
    restore_release(Database(spark, args.tables), args.old)
    return releases(spark, args)


def compare(spark: SparkSession, args: Namespace) -> bool:
    """Save a per-resource diff between two CDM releases. The newer release defaults to the latest."""
    old_cdm, new_cdm = (
        Database(spark, args.cdm, release=number) for number in (args.old, args.new)
    )
    changes = Database(spark, args.results).write(
        "release_changes", compare_releases(old_cdm, new_cdm)
    )
    _print_report(
        "changes",
        summarise_changes(changes).orderBy("change", "old_table", "new_table"),
    )
    return True


def trace(spark: SparkSession, args: Namespace) -> bool:
    """Trace CDM rows to their source resources, including the raw JSON if --source is given."""
    cdm = Database(spark, args.cdm)
    keys = {(args.table, row_id) for row_id in args.ids}
    rows = literal_table(spark, keys, {"cdm_table": "string", "cdm_pk": "bigint"})
    if args.source:
        lineage = tracing.fetch_sources(rows, cdm, Deliveries.open(spark, args.source))
    else:
        lineage = tracing.trace(rows, cdm["etl_provenance"])
    _print_report("sources", lineage.orderBy("cdm_pk"))
    return lineage.select("cdm_pk").distinct().count() == len(keys)


def load_vocabulary(spark: SparkSession, args: Namespace) -> bool:
    """Load an unpacked vocabulary download, replacing the stored vocabulary."""
    target = Database(spark, args.vocabulary)
    report = vocabulary.load(
        Downloads.from_folder(spark, args.download, vocabulary.BASE_DOWNLOAD), target
    )
    _print_preview("files", report.drop("download_id").orderBy("table_name"))
    any_accepted = not report.where("accepted").isEmpty()
    if any_accepted:
        _print_preview(
            "largest vocabularies", target["vocabulary_profile"].orderBy("place")
        )
    return any_accepted


def merge_vocabulary(spark: SparkSession, args: Namespace) -> bool:
    """Merge the new rows from a later download into the stored vocabulary."""
    target = Database(spark, args.vocabulary)
    if args.copy_from:
        vocabulary.copy(Database(spark, args.copy_from), target)
    merge_report = vocabulary.merge(
        Downloads.from_folder(spark, args.download, args.download_id), target
    )
    _print_preview("merged", merge_report.orderBy("table_name"))
    _print_preview("largest vocabularies", get_largest_vocabularies(target["concept"]))
    return not merge_report.isEmpty()


def cohorts(spark: SparkSession, args: Namespace) -> bool:
    """Generate the selected cohorts and write them to the cohort table, leaving other cohorts unchanged."""
    definitions = [COHORTS_BY_NAME[name] for name in dict.fromkeys(args.cohorts)]
    sizes = write_cohorts(
        Database(spark, args.cdm),
        Database(spark, args.results or args.cdm),
        definitions,
    )
    _print_preview("cohorts", sizes.orderBy("cohort_definition_id"))
    return True


def _rules(spark: SparkSession, args: Namespace) -> DataFrame | None:
    reader = spark.read.schema(to_ddl(SETTING_COLUMNS["plausibility_rules"]))
    return reader.parquet(args.rules) if args.rules else None


def dashboard(spark: SparkSession, args: Namespace) -> bool:
    """Run the threshold-based data quality checks and save the results."""
    cdm = Database(spark, args.cdm, as_stored=True)
    overrides = [LIFETIME_RECORDS_OVERRIDE] if args.lifetime_records else []
    overrides += read_overrides(spark, args.overrides) if args.overrides else []
    run_checks = (
        partial(run_catalogue, rules=_rules(spark, args))
        if args.catalogue
        else run_dashboard
    )
    results = run_checks(spark, cdm, args.results, args.today, overrides, args.exclude)
    failures = results.where("failed OR error IS NOT NULL").orderBy(
        "check_name", "field"
    )
    _print_preview("failed or errored", failures.drop("note"))
    _print_preview("summary", summarise_results(results))
    return failures.isEmpty()


def plausibility(spark: SparkSession, args: Namespace) -> bool:
    """Check events against per-concept rules for genders, units and values, and save the results."""
    results = run_plausibility(
        Database(spark, args.cdm, as_stored=True), _rules(spark, args), args.results
    )
    _print_preview("summary", summarise_results(results))
    return results.where("failed OR error IS NOT NULL").isEmpty()


def land(spark: SparkSession, args: Namespace) -> bool:
    """Append new raw files to the landing tables that the streaming jobs read."""
    print(
        ingest_new_files(args.source, Database(spark, args.tables)).count(), "new files"
    )
    return True


def flatten(spark: SparkSession, args: Namespace) -> bool:
    """Flatten deliveries into a table of resources and quarantine unparseable input."""
    staging_db = Database(spark, args.output)
    _print_report(
        "resources",
        census(stage_resources(Deliveries.open(spark, args.source), staging_db)),
    )
    _print_preview("quarantined", staging_db["quarantine"].drop("text"))
    return True


def reconcile(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile bulk exports against their manifests, and saved searches against their reported totals."""
    deliveries = Deliveries.open(spark, args.source)
    report_db = Database.for_output(spark, args.results)
    findings = reconcile_exports(deliveries, report_db)
    searches = report_db.write(
        "search_completeness", search_completeness(deliveries.files)
    )
    incomplete_searches = searches.where("NOT complete")
    print_table = _print_preview if args.results else _print_report
    print_table("exports", report_db["export_completeness"])
    print_table("files in question", findings.where("verdict <> 'ok'"))
    print_table("incomplete searches", incomplete_searches)
    return (
        report_db["export_completeness"].where("NOT complete").isEmpty()
        and incomplete_searches.isEmpty()
    )


def export(spark: SparkSession, args: Namespace) -> bool:
    """Export resources as NDJSON files, split by type."""
    _print_preview(
        "export",
        export_by_type(
            Deliveries.open(spark, args.source), args.output, args.types, args.since
        ),
    )
    return True


def bundles(spark: SparkSession, args: Namespace) -> bool:
    """Export one self-contained Bundle per patient."""
    sizes = export_bundles(
        Deliveries.open(spark, args.source), args.output, args.server
    )
    _print_preview(
        "bundles",
        sizes.selectExpr("count(*) AS bundles", "sum(n_missing) AS missing_resources"),
    )
    _print_preview("resources written", read_type_counts(spark, args.output))
    return True


def extract(spark: SparkSession, args: Namespace) -> bool:
    """Write one .json file per exported Bundle, for the selected patients or for all by default."""
    patients = args.patients and literal_table(
        spark, zip(args.patients), {"patient_id": "string"}
    )
    files = extract_bundles(spark, args.export, args.output, patients)
    _print_preview(
        "extracted", files.selectExpr("count(file_name) AS files", "sum(size) AS bytes")
    )
    missing_patients = files.where("file_name IS NULL").select("patient_id")
    _print_report("not in the export", missing_patients)
    return missing_patients.isEmpty()


def watch(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job over a folder of tables."""
    job = STREAM_JOBS[args.job](Database(spark, args.tables), args.state)
    job.start(args.every, args.files_per_batch).awaitTermination()
    _print_preview(args.job, job.result())
    return True


def train(spark: SparkSession, args: Namespace) -> bool:
    """Train and save the five-year diabetes risk model."""
    predictions = prediction.train(
        Database(spark, args.cdm), prediction.DIABETES_IN_FIVE_YEARS, args.model
    )
    print("held out:", prediction.evaluate_predictions(predictions.where("held_out")))
    return True


def score(spark: SparkSession, args: Namespace) -> bool:
    """Apply a saved diabetes model to another site's tables."""
    model = RiskModel.load(spark, args.model)
    predictions = prediction.apply_model(
        Database(spark, args.cdm), prediction.DIABETES_IN_FIVE_YEARS, model
    )
    print(
        "at this site:",
        prediction.evaluate_predictions(
            Database(spark, args.output).write("risk", predictions)
        ),
    )
    return True


def validate(spark: SparkSession, args: Namespace) -> bool:
    """Validate a saved diabetes model at a site and write a report containing only aggregate metrics."""
    cdm = Database(spark, args.cdm)
    study_spec = prediction.DIABETES_IN_FIVE_YEARS
    predictions = prediction.validate(
        cdm, study_spec, args.model, args.site, args.results, args.at_home
    )
    _print_preview(
        "validation", predictions.drop("person_id", "outcome", "risk").limit(1)
    )
    return True


def characterise(spark: SparkSession, args: Namespace) -> bool:
    """Profile the event tables of a CDM and save the distributions."""
    profile = distributions.compute_distributions(Database(spark, args.cdm))
    saved_df = Database(spark, args.results).write("characterisation", profile)
    _print_preview(
        "concepts per person",
        saved_df.where("analysis = 'concepts_per_person'").orderBy("cdm_table"),
    )
    return True


def effect(spark: SparkSession, args: Namespace) -> bool:
    """Compare matched new users of two drugs and save the effect estimates and diagnostics."""
    negative_controls = None if args.controls is None else tuple(args.controls)
    study_spec = EffectQuestion(
        args.drug, args.comparator, args.outcome, negative_controls
    )
    results_db = Database(spark, args.results)
    MatchedStudy(Database(spark, args.cdm), study_spec).save(results_db)
    estimate = results_db["effect_estimates"].where("NOT negative_control")
    _print_preview(
        "estimate", estimate.select(estimate.colRegex("`.*(rate_ratio|ci_).*`"))
    )
    _print_preview("diagnostics", results_db["study_diagnostics"])
    return True


def site_study(spark: SparkSession, args: Namespace) -> bool:
    """Run the network study on one site's CDM and write a results package that can be shared externally."""
    network.run_at_site(
        Database(spark, args.cdm), args.site, args.results, args.least_count
    )
    return True


def pool(spark: SparkSession, args: Namespace) -> bool:
    """Pool the results packages from all sites in the network study."""
    pooled_df = Database(spark, args.results).write(
        "network_study", network.pool(spark, args.results)
    )
    _print_preview(
        "pooled",
        pooled_df.where(f"site = '{network.POOLED}'").orderBy(
            pooled_df.share_low.desc()
        ),
    )
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a predefined query over a folder of tables."""
    rows = discover_queries()[args.query](spark, args.tables)
    if args.output:
        _print_preview(args.query, Database(spark, args.output).write(args.query, rows))
    else:
        _print_report(args.query, rows)
    return True
