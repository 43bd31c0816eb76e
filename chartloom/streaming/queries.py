"""Entry points that run each streaming job on all available data in a folder of tables.

Pass the same `state` folder again to resume from the previous run's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.runtime.scratch import new_scratch_path
from chartloom.sources.database import Database
from chartloom.streaming import derived, landing


def stream_ingest_resources(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Stage incoming export lines by resource type, quarantine malformed lines, and count arrivals per day."""
    job = landing.ResourceIngestionJob(
        Database(spark, folder), state or new_scratch_path(spark, "ingest")
    )
    return job.catch_up()


def stream_upsert_resources(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Upsert the latest version of each resource from repeated, out-of-order exports."""
    job = landing.LatestResourceJob(
        Database(spark, folder), state or new_scratch_path(spark, "current")
    )
    return job.catch_up()


def stream_link_late_patients(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Buffer facts until their patient arrives, so that out-of-order files cause no rejections."""
    job = landing.PendingFactJob(
        Database(spark, folder), state or new_scratch_path(spark, "waiting")
    )
    return job.catch_up()


def stream_unmapped_rates(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Track the percentage of unmapped codes per day, resource type and vocabulary."""
    job = landing.UnmappedRateJob(
        Database(spark, folder), state or new_scratch_path(spark, "rates")
    )
    return job.catch_up()


def stream_observation_periods(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Incrementally update each person's inferred observation period, including late-arriving events."""
    job = derived.ObservationPeriodJob(
        Database(spark, folder), state or new_scratch_path(spark, "periods")
    )
    return job.catch_up()


def stream_drug_eras(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Incrementally update drug eras, merging eras when a late exposure closes the gap between them."""
    job = derived.DrugEraJob(
        Database(spark, folder), state or new_scratch_path(spark, "eras")
    )
    return job.catch_up()
