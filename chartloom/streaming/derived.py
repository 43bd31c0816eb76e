"""Streaming jobs that incrementally maintain derived tables from CDM events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from chartloom.derived import eras
from chartloom.derived.events import select_events
from chartloom.derived.periods import PERIOD_SOURCES, SPAN_SCHEMA, compute_event_spans
from chartloom.operators.frames import union_all
from chartloom.operators.intervals import collapse_intervals
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import CDM_COLUMNS, DRUG
from chartloom.sources.batches import AppendTable, UpsertTable
from chartloom.sources.database import Database
from chartloom.streaming.job import StreamJob, StreamFactory


class ObservationPeriodJob(StreamJob):
    """Maintains each person's observation period in `periods`, inferred from all event tables.

    The state is one small row per person, and each batch upserts only the affected persons.
    """

    def __init__(self, source: Database, folder: str):
        super().__init__(source, folder)
        schema = {**SPAN_SCHEMA, "events": "bigint", "last_loaded_at": "timestamp"}
        self.periods = UpsertTable(
            self.spark, f"{self.folder}/periods", schema, ["person_id"]
        )

    def prepare(self, read_stream: StreamFactory) -> DataFrame:
        tables = [table for table in PERIOD_SOURCES if table.name in self.source]
        streams = {table.name: read_stream(table.name) for table in tables}
        events = union_all(
            select_events(streams, table, "loaded_at") for table in tables
        )
        return compute_event_spans(
            events, "count(*) AS events", "max(loaded_at) AS last_loaded_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.periods.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.periods.read()


class DrugEraJob(StreamJob):
    """Maintains drug eras in `runs`. Exposures that end before they start are written to `quarantine`.

    Interval merging is associative, so each batch is merged with the stored eras for its (person, ingredient)
    keys without rereading earlier exposures. The result replaces all eras for those keys.
    """

    def __init__(self, source: Database, folder: str):
        super().__init__(source, folder)
        self._ingredients = materialize(
            eras.map_drugs_to_ingredients(source), "ingredients"
        )
        self.quarantine = AppendTable(
            self.spark, f"{self.folder}/quarantine", CDM_COLUMNS[DRUG.name]
        )
        self.runs = UpsertTable(
            self.spark, f"{self.folder}/eras", eras.UNNUMBERED_ERA_SCHEMA, eras.ERA_KEY
        )

    def prepare(self, read_stream: StreamFactory) -> DataFrame:
        return read_stream(DRUG.name)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_reversed = f"coalesce({DRUG.end} < {DRUG.start}, false)"
        self.quarantine.write(batch_id, batch.where(is_reversed))
        exposures = eras.expand_to_ingredients(
            batch.where(f"NOT {is_reversed}"), self._ingredients
        )
        merge_eras = partial(
            collapse_intervals, keys=eras.ERA_KEY, gap_days=eras.PERSISTENCE_DAYS
        )
        self.runs.fold(batch_id, exposures, merge_eras)

    def result(self) -> DataFrame:
        return self.runs.read().selectExpr(*eras.DRUG_ERA_COLUMNS)
