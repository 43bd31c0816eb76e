"""Streaming jobs that consume NDJSON lines with the schema of the `export_lines` landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.conversion.records import extract_codes, extract_patient_keys
from chartloom.conversion.resources import line_texts, parse_resources
from chartloom.functions.dates import parse_instant, to_utc_date
from chartloom.functions.ratios import percent
from chartloom.operators.frames import exprs, union_all
from chartloom.operators.joins import lookup
from chartloom.runtime.scratch import materialize
from chartloom.schemas.fhir import META
from chartloom.sources.batches import AppendTable, UpsertTable
from chartloom.sources.database import Database
from chartloom.streaming.job import StreamJob, StreamFactory
from chartloom.vocabulary.codes import code_map, resolve_codes

_LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "received_at": "timestamp"}
_QUARANTINE_COLUMNS = {**_LINE_COLUMNS, "line_text": "string"}
_RESOURCE_COLUMNS = {
    "resource_type": "string",
    "resource_id": "string",
    **_LINE_COLUMNS,
    "json": "string",
}


def _read_line_stream(read_stream: StreamFactory) -> DataFrame:
    return line_texts(read_stream("export_lines"), "line_no", "received_at").drop("pos")


class ResourceIngestionJob(StreamJob):
    """Appends resources to `staged`, partitioned by type, and lines that are not JSON objects to `quarantine`."""

    reads_batch_repeatedly = True

    def __init__(self, source: Database, folder: str):
        super().__init__(source, folder)
        self.staged = AppendTable(
            self.spark,
            f"{self.folder}/staged",
            _RESOURCE_COLUMNS,
            split_by=["resource_type"],
        )
        self.quarantine = AppendTable(
            self.spark, f"{self.folder}/quarantine", _QUARANTINE_COLUMNS
        )
        keys = {"received_day": "date", "resource_type": "string"}
        metrics = {
            "n_lines": "bigint",
            "without_id": "bigint",
            "last_received_at": "timestamp",
        }
        self.arrivals = UpsertTable(
            self.spark, f"{self.folder}/arrivals", keys | metrics, list(keys)
        )

    def prepare(self, read_stream: StreamFactory) -> DataFrame:
        return parse_resources(_read_line_stream(read_stream)).drop("doc")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.staged.write(batch_id, batch.where("NOT malformed"))
        self.quarantine.write(
            batch_id, batch.where("malformed").withColumnRenamed("json", "line_text")
        )
        line_metrics = batch.selectExpr(
            f"{to_utc_date('received_at')} AS received_day",
            "if(malformed, '!malformed', coalesce(resource_type, '?')) AS resource_type",
            "1L AS n_lines",
            "bigint(resource_id IS NULL) AS without_id",
            "received_at AS last_received_at",
        )
        agg_exprs = exprs(
            "sum(n_lines) AS n_lines",
            "sum(without_id) AS without_id",
            "max(last_received_at) AS last_received_at",
        )
        self.arrivals.fold(
            batch_id,
            line_metrics,
            lambda df: df.groupBy(*self.arrivals.keys).agg(*agg_exprs),
        )

    def result(self) -> DataFrame:
        """Return line counts per day received and resource type."""
        return self.arrivals.read()


class LatestResourceJob(StreamJob):
    """Upserts the latest version of each resource into `current`, regardless of arrival order."""

    # Rank by last update, with nulls treated as oldest. Break ties by latest arrival, then by last line.
    _RANKED = (
        "last_updated",
        "received_at",
        "file_path",
        "line_no",
        "version_id",
        "json",
    )

    def __init__(self, source: Database, folder: str):
        super().__init__(source, folder)
        schema = {
            **_RESOURCE_COLUMNS,
            "last_updated": "timestamp",
            "version_id": "string",
            "deliveries": "bigint",
        }
        keys = ["resource_type", "resource_id"]
        self.current = UpsertTable(self.spark, f"{self.folder}/current", schema, keys)

    def prepare(self, read_stream: StreamFactory) -> DataFrame:
        return (
            parse_resources(_read_line_stream(read_stream), {"meta": META})
            .where("resource_type IS NOT NULL AND resource_id IS NOT NULL")
            .selectExpr(
                *_RESOURCE_COLUMNS,
                f"{parse_instant('doc.meta.lastUpdated')} AS last_updated",
                "doc.meta.versionId AS version_id",
                "1L AS deliveries",
            )
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_expr = f"max(struct({', '.join(self._RANKED)})) AS winner"
        grouped = versions.groupBy(*self.current.keys).agg(
            *exprs(latest_expr, "sum(deliveries) AS deliveries")
        )
        return grouped.select(*self.current.keys, "winner.*", "deliveries")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.current.fold(batch_id, batch, self._newest)

    def result(self) -> DataFrame:
        """Return each resource's latest version metadata, source file and line, and delivery count."""
        return self.current.read().drop("received_at", "json")


class PendingFactJob(StreamJob):
    """Buffers each fact until its patient arrives, with no timeout, then emits it exactly once.

    Pending facts are stored in a table rather than in per-patient state, because a single placeholder patient
    can have more facts than fit in one task. Emitted facts are deleted from that table, and each batch looks
    up only the patients it references.
    """

    reads_batch_repeatedly = True

    def __init__(self, source: Database, folder: str):
        super().__init__(source, folder)
        fact_schema = {**_LINE_COLUMNS, "patient_key": "string", "resource": "string"}
        self.held = UpsertTable(
            self.spark,
            f"{self.folder}/held",
            fact_schema,
            ["patient_key", *_LINE_COLUMNS],
            snapshot_every=8,
        )
        self.released = AppendTable(self.spark, f"{self.folder}/released", fact_schema)
        patient_schema = {"patient_key": "string", "arrived_at": "timestamp"}
        self.patients = UpsertTable(
            self.spark, f"{self.folder}/patients", patient_schema, ["patient_key"]
        )

    def prepare(self, read_stream: StreamFactory) -> DataFrame:
        lines = _read_line_stream(read_stream).selectExpr("*", "json AS resource")
        return extract_patient_keys(lines).drop("resource_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        join_keys = ["patient_key"]
        new_patients = batch.where("is_loadable").selectExpr(
            "patient_key", "received_at AS arrived_at"
        )
        agg_exprs = exprs("min(arrived_at) AS arrived_at")
        self.patients.fold(
            batch_id, new_patients, lambda df: df.groupBy(join_keys).agg(*agg_exprs)
        )

        unblocked = materialize(
            self.held.read(before=batch_id, only=new_patients.select(join_keys)),
            "woken",
        )
        new_facts = batch.where("resource_type <> 'Patient'")
        facts = lookup(
            new_facts,
            self.patients.read(before=batch_id + 1, only=new_facts),
            join_keys,
        )
        self.released.write(
            batch_id, union_all([facts.where("arrived_at IS NOT NULL"), unblocked])
        )
        self.held.upsert(
            batch_id,
            facts.where("arrived_at IS NULL"),
            cleared=unblocked.select(self.held.keys),
        )

    def result(self) -> DataFrame:
        """Return each fact's state ('on_time', 'waited' or 'orphan') and release time."""
        released = lookup(
            self.released.read(), self.patients.read(), ["patient_key"], "inner"
        ).selectExpr(
            "*",
            "if(arrived_at > received_at, 'waited', 'on_time') AS state",
            "greatest(arrived_at, received_at) AS released_at",
        )
        facts = union_all(
            [released, self.held.read().selectExpr("*", "'orphan' AS state")]
        )
        return facts.select(
            "file_path", "line_no", "patient_key", "state", "released_at"
        )


class UnmappedRateJob(StreamJob):
    """Tracks the percentage of facts with no standard concept in `rates`, per day, resource type and vocabulary."""

    def __init__(self, source: Database, folder: str):
        super().__init__(source, folder)
        self._codes = materialize(code_map(source), "code-map")
        keys = {
            "received_day": "date",
            "resource_type": "string",
            "vocabulary_id": "string",
        }
        metrics = {"facts": "bigint", "unmapped": "bigint", "pct": "double"}
        self.rates = UpsertTable(
            self.spark, f"{self.folder}/rates", keys | metrics, list(keys)
        )

    def prepare(self, read_stream: StreamFactory) -> DataFrame:
        facts = extract_codes(_read_line_stream(read_stream))
        return facts.selectExpr(
            f"{to_utc_date('received_at')} AS received_day",
            "resource_type",
            "vocabulary_id",
            "source_value",
        )

    def _totals(self, counts: DataFrame) -> DataFrame:
        agg_exprs = exprs("sum(facts) AS facts", "sum(unmapped) AS unmapped")
        totals = counts.groupBy(*self.rates.keys).agg(*agg_exprs)
        return totals.selectExpr("*", f"{percent('unmapped', 'facts')} AS pct")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = resolve_codes(
            batch.groupBy(*batch.columns).count(), self._codes
        ).selectExpr(
            "received_day",
            "resource_type",
            "coalesce(vocabulary_id, '?') AS vocabulary_id",
            "count AS facts",
            "if(concept_id = 0, count, 0) AS unmapped",
        )
        self.rates.fold(batch_id, counts, self._totals)

    def result(self) -> DataFrame:
        return self.rates.read()
