"""Incrementally update a CDM as new exports arrive, without reprocessing earlier ones.

Resources are keyed by type and id, and the CDM holds the latest version of each. A revision replaces the row and
keeps its id; a retraction, such as `entered-in-error`, deletes it. When a person, visit, provider or care site is
added or removed, the rows that reference it are relinked. Observation periods and eras are recomputed only for
the affected persons. The result has the same rows as a full conversion of the latest versions.

An update parses only the new export and reads only the affected buckets of the state. To allow this pruning,
each state table is bucketed by its lookup key: the resource, the reference target, or the person.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.conversion.entities import JOIN_KEYS, build_crosswalk, classify_entities
from chartloom.conversion.facts import (
    FACT_ORDER,
    get_distinct_codes,
    build_fact_table,
    classify_facts,
)
from chartloom.conversion.ledger import (
    ClassifiedRecords,
    build_health_system_tables,
    classify_other_records,
)
from chartloom.conversion.records import extract_records, get_record_schema
from chartloom.conversion.resources import LOAD_ORDER, read_resource_texts
from chartloom.conversion.versions import (
    RESOURCE_KEY,
    RESOURCE_TYPE_BY_JOIN_KEY,
    mark_current,
    key_may_match_types,
    targets,
    with_resource_keys,
)
from chartloom.conversion.visits import join_provider_and_care_site, classify_visits
from chartloom.derived import eras, periods
from chartloom.functions.literals import is_in, translate
from chartloom.operators.frames import (
    conform_to_schema,
    exprs,
    literal_table,
    union_all,
    with_exprs,
)
from chartloom.operators.joins import lookup
from chartloom.operators.numbering import number_rows
from chartloom.plans import convert
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.scratch import scratch_scope, materialize
from chartloom.schemas.cdm import CONDITION, DRUG
from chartloom.schemas.fhir import FACT_TYPES
from chartloom.schemas.ledger import (
    ENTITY_COLUMNS,
    FACT_COLUMNS,
    OUTCOME_COLUMNS,
    VISIT_COLUMNS,
)
from chartloom.schemas.vocabulary import CORE_TABLES
from chartloom.sources.batches import AppendTable
from chartloom.sources.buckets import BucketedTable
from chartloom.sources.database import Database, Tables, get_table_or_empty
from chartloom.sources.deliveries import Deliveries
from chartloom.vocabulary.codes import build_code_map_for

_ERA_COLUMNS = {
    "destination": "string",
    "row_id": "bigint",
    **eras.UNNUMBERED_ERA_SCHEMA,
}
_ERA_TABLES = {DRUG.name: "drug_era", CONDITION.name: "condition_era"}
_EVENT_COLUMNS = ("destination", "person_id", "concept_id", "start_date", "end_date")
_LINKED_TYPES = {"visit": ("Encounter",), "fact": FACT_TYPES}
_RECORDS_PER_BUCKET = 2_000_000


class _StateTables:
    """State tables of an incremental CDM. Each update appends one batch to them."""

    def __init__(self, spark: SparkSession, folder: str, shelves: int = 1):
        self.spark = spark
        self.files = AppendTable(spark, f"{folder}/files", {"file_path": "string"})
        self.last_ids = AppendTable(
            spark, f"{folder}/last_ids", {"destination": "string", "row_id": "bigint"}
        )
        self.others = AppendTable(spark, f"{folder}/others", OUTCOME_COLUMNS)

        def bucketed_table(
            name: str, columns: Mapping[str, str], *keys: str
        ) -> BucketedTable:
            return BucketedTable(spark, f"{folder}/{name}", columns, keys, shelves)

        key_schema = {RESOURCE_KEY: "string"}
        # The latest record per resource and its conversion outcome. The outcome tables also serve as crosswalks.
        self.records = bucketed_table(
            "records", get_record_schema(spark) | key_schema, RESOURCE_KEY
        )
        self.entities = bucketed_table(
            "entities", ENTITY_COLUMNS | key_schema, RESOURCE_KEY
        )
        self.visits = bucketed_table("visits", VISIT_COLUMNS | key_schema, RESOURCE_KEY)
        self.facts = bucketed_table("facts", FACT_COLUMNS | key_schema, RESOURCE_KEY)
        # Reverse index from each target to the resources that reference it, or did so in an earlier version.
        self.links = bucketed_table(
            "links", {"target": "string", **key_schema}, "target", RESOURCE_KEY
        )
        event_schema = {column: FACT_COLUMNS[column] for column in _EVENT_COLUMNS}
        self.events = bucketed_table(
            "events",
            event_schema | key_schema,
            "person_id",
            "destination",
            RESOURCE_KEY,
        )
        self.periods = bucketed_table("periods", periods.SPAN_SCHEMA, "person_id")
        self.eras = bucketed_table(
            "eras", _ERA_COLUMNS, "person_id", "destination", "concept_id"
        )


class _BatchUpdate:
    """Writes one batch. `initial_ids` optionally supplies existing (resource_key, destination, row_id) values."""

    def __init__(
        self,
        state: _StateTables,
        vocabulary: Tables,
        records: DataFrame,
        initial_ids: DataFrame | None,
    ):
        self._state = state
        self._vocabulary = vocabulary
        self._first_ids = initial_ids
        self._batch = len(state.files.batches())
        self._delivered = with_resource_keys(records)
        assigned_ids = (
            state.last_ids.read(before=self._batch)
            if initial_ids is None
            else initial_ids
        )
        self._last_ids = dict(
            assigned_ids.groupBy("destination").max("row_id").collect()
        )

    def apply(self, paths: DataFrame) -> None:
        state, batch_id = self._state, self._batch
        flagged_df = mark_current(
            self._delivered, state.records.read(batch_id, only=self._delivered)
        )
        stale_df = with_exprs(
            flagged_df.where("kind <> 'other' AND NOT is_current"),
            destination="'duplicate'",
        )
        # All tasks read the incoming records. The bucketed copy loses their order and is several times larger.
        current_df = flagged_df.where("kind <> 'other' AND is_current").select(
            *state.records.columns
        )
        tasks = [
            partial(self._convert, current_df),
            partial(state.records.upsert, batch_id, current_df),
            partial(
                state.links.upsert,
                batch_id,
                targets(current_df, *RESOURCE_TYPE_BY_JOIN_KEY),
            ),
            partial(
                state.others.write,
                batch_id,
                union_all([classify_other_records(self._delivered), stale_df]),
            ),
        ]
        run_concurrently(state.spark, tasks)
        state.files.write(batch_id, paths)

    def _convert(self, current_df: DataFrame) -> None:
        state = self._state
        self._upsert_keeping_ids(
            state.entities, classify_entities(current_df), LOAD_ORDER
        )
        self._update_visits(
            self._with_dependants(current_df, "visit", [state.entities])
        )
        self._update_facts(
            self._with_dependants(current_df, "fact", [state.entities, state.visits])
        )
        event_changes = self._changes(state.visits, state.facts).where(
            "destination <> 'rejected'"
        )
        state.events.upsert(self._batch, event_changes)
        run_concurrently(state.spark, [self._update_periods, self._update_eras])
        self._note_last_ids()

    def _changes(self, *tables: BucketedTable) -> DataFrame:
        """Return the rows this batch wrote to the tables, plus the rows it replaced, flagged as `is_removed`."""
        return union_all(table.changes([self._batch]) for table in tables)

    def _upsert_keeping_ids(
        self, table: BucketedTable, classified_df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Upsert classified records. Those with an unchanged destination keep their id; the rest get new ids."""
        df = with_resource_keys(classified_df)
        previous_df = None
        existing_ids = self._first_ids
        if self._batch:
            df = materialize(df, "triaged")
            stored_df = table.read(self._batch, only=df.select(RESOURCE_KEY))
            columns = [
                column
                for column in (RESOURCE_KEY, "row_id", *_EVENT_COLUMNS)
                if column in stored_df.columns
            ]
            existing_ids = previous_df = materialize(
                stored_df.select(columns), "previous"
            )
        if existing_ids is None:
            df = with_exprs(df, row_id="bigint(NULL)")
        else:
            df = df.join(
                existing_ids.select(RESOURCE_KEY, "destination", "row_id"),
                [RESOURCE_KEY, "destination"],
                "left",
            )
        tagged_df = with_exprs(df, id_source="if(row_id IS NULL, destination, 'kept')")
        numbered_df = number_rows(
            tagged_df, "next_id", order_by, within="id_source", after=self._last_ids
        )
        table.upsert(
            self._batch,
            with_exprs(numbered_df, row_id="coalesce(row_id, next_id)"),
            previous_df,
        )

    def _with_dependants(
        self, current_df: DataFrame, kind: str, parent_tables: Sequence[BucketedTable]
    ) -> DataFrame:
        """Return incoming records of `kind`, plus stored ones that reference a resource this batch added or removed."""
        incoming_df = current_df.where(f"kind = '{kind}'")
        if not self._batch:
            return incoming_df
        changes_df = self._changes(*parent_tables).where("destination <> 'rejected'")
        net_change = exprs("sum(if(is_removed, -1, 1)) AS gain")
        changed_targets = materialize(
            changes_df.groupBy(*exprs(f"{RESOURCE_KEY} AS target"))
            .agg(*net_change)
            .where("gain <> 0"),
            "moves",
        )
        if changed_targets.isEmpty():
            return incoming_df
        links_df = self._state.links.read(self._batch, only=changed_targets).where(
            key_may_match_types(_LINKED_TYPES[kind])
        )
        affected_keys = links_df.join(current_df, RESOURCE_KEY, "left_anti")
        stored_df = self._state.records.read(
            self._batch, only=materialize(affected_keys, "concerned")
        )
        return union_all(
            [
                incoming_df,
                materialize(stored_df.where(f"kind = '{kind}'"), "dependants"),
            ]
        )

    def _crosswalk(
        self, state_table: BucketedTable, table_name: str, records: DataFrame
    ) -> DataFrame:
        """Build the id crosswalk for `table_name`, limited to the resources that `records` reference."""
        referenced_keys = targets(records, JOIN_KEYS[table_name]).selectExpr(
            f"target AS {RESOURCE_KEY}"
        )
        return build_crosswalk(
            state_table.read(
                self._batch + 1, only=referenced_keys if self._batch else None
            ),
            table_name,
        )

    def _update_visits(self, encounters: DataFrame) -> None:
        table_names = ("person", "provider", "care_site")
        lookup_tasks = (
            partial(self._crosswalk, self._state.entities, name, encounters)
            for name in table_names
        )
        persons, providers, care_sites = run_concurrently(
            self._state.spark, lookup_tasks
        )
        visits = join_provider_and_care_site(
            classify_visits(encounters, persons), providers, care_sites
        )
        self._upsert_keeping_ids(self._state.visits, visits, LOAD_ORDER)

    def _update_facts(self, records: DataFrame) -> None:
        lookup_tasks = [
            lambda: materialize(
                build_code_map_for(get_distinct_codes(records), self._vocabulary),
                "code-map",
            ),
            partial(self._crosswalk, self._state.entities, "person", records),
            partial(self._crosswalk, self._state.visits, "visit_occurrence", records),
        ]
        code_map, persons, visits = run_concurrently(self._state.spark, lookup_tasks)
        classified_df = classify_facts(records, persons, code_map)
        joined_df = lookup(
            classified_df, visits, ["visit_key"], keys_like=records, prefer_hash=True
        )
        self._upsert_keeping_ids(self._state.facts, joined_df, FACT_ORDER)

    def _update_periods(self) -> None:
        """Extend observation periods to cover new events. Fully recompute only those that lost a boundary event."""
        state, batch_id = self._state, self._batch
        is_period_source = is_in(
            "destination", (table.name for table in periods.PERIOD_SOURCES)
        )
        changes_df = self._changes(state.events).where(is_period_source)
        if not batch_id:
            state.periods.upsert(batch_id, periods.compute_event_spans(changes_df))
            return
        stored_periods = materialize(
            state.periods.read(batch_id, only=changes_df), "periods"
        )
        is_on_boundary = "period_start IN (start_date, end_date) OR period_end IN (start_date, end_date)"
        removed_boundary_events = lookup(
            changes_df.where("is_removed"), stored_periods, ["person_id"]
        ).where(is_on_boundary)
        persons_to_recompute = materialize(
            removed_boundary_events.select("person_id").distinct(), "shrunk"
        )

        valid_periods = stored_periods.join(
            persons_to_recompute, "person_id", "left_anti"
        ).toDF("person_id", "start_date", "end_date")
        event_dfs = [valid_periods, changes_df.where("is_removed IS NULL")]
        if not persons_to_recompute.isEmpty():
            event_dfs.append(
                state.events.read(batch_id + 1, only=persons_to_recompute).where(
                    is_period_source
                )
            )
        state.periods.upsert(
            batch_id,
            periods.compute_event_spans(union_all(event_dfs)),
            cleared=stored_periods,
        )

    def _update_eras(self) -> None:
        """Recompute drug or condition eras for persons whose rows in the corresponding source table changed."""
        state, batch_id = self._state, self._batch
        is_era_source = is_in("destination", _ERA_TABLES)
        affected_events = affected_keys = self._changes(state.events).where(
            is_era_source
        )
        if batch_id:
            affected_keys = materialize(
                affected_keys.select("person_id", "destination").distinct(), "touched"
            )
            affected_events = materialize(
                state.events.read(batch_id + 1, only=affected_keys).where(
                    is_era_source
                ),
                "events",
            )
        events_df = conform_to_schema(affected_events, FACT_COLUMNS)
        eras_by_table = {
            "drug_era": eras.compute_drug_eras(
                build_fact_table(events_df, DRUG), self._vocabulary
            ),
            "condition_era": eras.compute_condition_eras(
                build_fact_table(events_df, CONDITION)
            ),
        }
        eras_df = union_all(
            with_exprs(df, destination=f"'{table}'")
            for table, df in eras_by_table.items()
        )
        numbered_df = number_rows(
            eras_df, "row_id", eras.ERA_ORDER, "destination", self._last_ids
        )
        stale_keys = with_exprs(
            affected_keys, destination=translate("destination", _ERA_TABLES)
        )
        state.eras.upsert(
            batch_id, numbered_df, cleared=state.eras.read(batch_id, only=stale_keys)
        )

    def _note_last_ids(self) -> None:
        state = self._state
        previous_max_ids = literal_table(
            state.spark, self._last_ids.items(), state.last_ids.columns
        )
        assigned_ids = union_all(
            [
                previous_max_ids,
                self._changes(state.entities, state.visits, state.facts, state.eras),
            ]
        )
        state.last_ids.write(
            self._batch,
            assigned_ids.groupBy("destination").agg(*exprs("max(row_id) AS row_id")),
        )


class IncrementalCdm:
    """A CDM stored in `folder` as state tables, with one batch appended per update.

    The list of applied files is written last and commits the batch. Until then readers see the previous
    state, so an interrupted update can safely be rerun.

    The first batch splits the state into `shelves` partitions of key buckets, by default one per two million
    resources in that batch. Partitions are split in half as the CDM grows, without rewriting any rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary: Tables,
        shelves: int | None = None,
    ):
        self.spark = spark
        self._folder, self._shelves = folder, shelves
        self._vocabulary = vocabulary
        self._core_vocabulary = {
            name: get_table_or_empty(spark, vocabulary, name) for name in CORE_TABLES
        }
        self._state = _StateTables(spark, folder)

    @property
    def files(self) -> AppendTable:
        """The `file_path` of every applied file, with one batch per update."""
        return self._state.files

    def _apply(
        self, records: DataFrame, paths: DataFrame, initial_ids: DataFrame | None = None
    ) -> None:
        if not self.files.batches():
            num_partitions = (
                self._shelves or math.ceil(records.count() / _RECORDS_PER_BUCKET) or 1
            )
            self._state = _StateTables(self.spark, self._folder, num_partitions)
        _BatchUpdate(self._state, self._core_vocabulary, records, initial_ids).apply(
            paths
        )

    def adopt(self, source_db: Database) -> None:
        """Bootstrap the state from a fully converted database, preserving its ids. Its deliveries are not needed.

        A resource that was loaded more than once is deduplicated to its latest version, under the id that
        foreign keys reference.
        """
        if self.files.batches():
            raise ValueError(
                "only a CDM without any update can start from a converted database"
            )
        if "etl_records" not in source_db or source_db["etl_summary"].isEmpty():
            raise ValueError(f"{source_db.folder} holds no complete conversion")
        with scratch_scope(self.spark):
            grouped_ids = with_resource_keys(source_db["etl_row_ids"]).groupBy(
                RESOURCE_KEY, "destination"
            )
            initial_ids = materialize(
                grouped_ids.agg(*exprs("max(row_id) AS row_id")), "first-ids"
            )
            self._apply(source_db["etl_records"], source_db["etl_files"], initial_ids)

    def update(self, deliveries: Deliveries) -> bool:
        """Apply the files that have not been applied yet, and return whether there were any.

        Files are identified by path, so deliveries must always be opened at the same root.
        """
        with scratch_scope(self.spark):
            new_paths = materialize(
                deliveries.source_paths().join(
                    self.files.read(), "file_path", "left_anti"
                ),
                "paths",
            )
            if new_paths.isEmpty():
                return False
            new_deliveries = (
                deliveries.only(new_paths) if self.files.batches() else deliveries
            )
            records = materialize(
                extract_records(read_resource_texts(new_deliveries, keep_digits=False)),
                "records",
            )
            self._apply(records, new_paths)
        return True

    def ledger(self, num_updates: int | None = None) -> ClassifiedRecords:
        """Return the conversion outcome of every resource, optionally as of the first `num_updates` updates.

        A version that was already stale on arrival is classified as a duplicate. One superseded later is omitted.
        """
        state = self._state
        num_batches = len(self.files.batches(num_updates))
        outcome_dfs = (
            table.read(num_batches)
            for table in (state.entities, state.visits, state.facts, state.others)
        )
        return ClassifiedRecords(*outcome_dfs, self._core_vocabulary["concept"])

    def tables(self, num_updates: int | None = None) -> Mapping[str, DataFrame]:
        """Return the clinical, derived, provenance and vocabulary tables for use in cohorts, checks and studies."""
        num_batches = len(self.files.batches(num_updates))
        classified = self.ledger(num_batches)
        eras_df = self._state.eras.read(num_batches)
        periods_df = self._state.periods.read(num_batches)

        def select_era_table(name: str, columns: Sequence[str]) -> DataFrame:
            return eras_df.where(f"destination = '{name}'").selectExpr(
                f"row_id AS {name}_id", *columns
            )

        return {
            **self._core_vocabulary,
            **classified.clinical_tables(),
            "observation_period": periods_df.selectExpr(
                "person_id AS observation_period_id", *periods.PERIOD_COLUMNS
            ),
            "drug_era": select_era_table("drug_era", eras.DRUG_ERA_COLUMNS),
            "condition_era": select_era_table(
                "condition_era", eras.CONDITION_ERA_COLUMNS
            ),
            "etl_provenance": classified.provenance(),
        }

    def history(self) -> DataFrame:
        """Return row counts per update and table, as (update, destination, written, replaced, rows_after).

        `replaced` counts existing rows that the update superseded through revision, retraction or relinking.
        """
        state = self._state
        batch_ids = self.files.batches()
        change_logs = [
            table.changes(batch_ids)
            for table in (state.entities, state.visits, state.facts, state.eras)
        ]
        period_changes = with_exprs(
            state.periods.changes(batch_ids), destination="'observation_period'"
        )
        running_total = (
            "sum(written - replaced) OVER (PARTITION BY destination ORDER BY update)"
        )
        return (
            union_all(
                [period_changes, state.others.read_batches(batch_ids), *change_logs]
            )
            .groupBy(*exprs("int(batch_id + 1) AS update", "destination"))
            .agg(
                *exprs(
                    "count_if(is_removed IS NULL) AS written",
                    "count(is_removed) AS replaced",
                )
            )
            .selectExpr("*", f"{running_total} AS rows_after")
        )

    def publish(self, output: Database, release: convert.Release | None = None) -> None:
        """Publish the current state as the next release of a CDM database, as a full conversion does."""
        classified, release = self.ledger(), release or convert.Release()
        populated_tables = {
            name: df
            for name, df in self.tables().items()
            if name in convert.POPULATED_TABLES
        }
        records = self._state.records.read(before=len(self.files.batches()))

        def write_records(draft: Database) -> Mapping[str, int]:
            draft.write_all(
                build_health_system_tables(classified.entities, classified.concept)
                | populated_tables
                | convert.build_audit_tables(classified, release)
                | {
                    "etl_files": self.files.read(),
                    "etl_records": records.drop(RESOURCE_KEY),
                }
            )
            return (
                classified.outcomes()
                .selectExpr(*convert.INPUT_COUNT_EXPRS)
                .first()
                .asDict()
            )

        convert.publish_release(output, self._vocabulary, release, write_records)
