"""The conversion pipeline's steps and their dependencies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from chartloom.conversion.entities import build_crosswalk, classify_entities
from chartloom.conversion.facts import (
    FACT_ORDER,
    get_distinct_codes,
    filter_fact_records,
    classify_facts,
)
from chartloom.conversion.ledger import ClassifiedRecords, classify_other_records
from chartloom.conversion.records import extract_records
from chartloom.conversion.resources import LOAD_ORDER, read_resource_texts
from chartloom.conversion.visits import join_provider_and_care_site, classify_visits
from chartloom.derived import periods
from chartloom.derived.events import union_events
from chartloom.operators.frames import conform_to_schema, with_exprs
from chartloom.operators.joins import lookup
from chartloom.operators.numbering import number_rows
from chartloom.runtime.concurrency import run_concurrently
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import CDM_COLUMNS
from chartloom.schemas.vocabulary import CORE_TABLES
from chartloom.sources.database import Tables, get_table_or_empty
from chartloom.sources.deliveries import Deliveries
from chartloom.vocabulary.codes import build_code_map_for


class Conversion:
    """Pipeline that converts records to CDM tables. Each step runs lazily and at most once.

    References are resolved by joins over all records, so resolution does not depend on which file holds a
    target or on file order. Missing vocabulary tables are treated as empty.
    """

    def __init__(self, records: DataFrame, vocabulary: Tables):
        self.spark = records.sparkSession
        self.records = records
        self.vocabulary = {
            name: get_table_or_empty(self.spark, vocabulary, name)
            for name in CORE_TABLES
        }

    @classmethod
    def of(
        cls,
        deliveries: Deliveries,
        vocabulary: Tables,
        types: Sequence[str] | None = None,
    ) -> Conversion:
        """Create a conversion from `deliveries`, optionally limited to `types`. This is the only pass over JSON."""
        records = extract_records(
            read_resource_texts(deliveries, keep_digits=False), types
        )
        return cls(materialize(records, "records", partition_by=["kind"]), vocabulary)

    @cached_property
    def code_map(self) -> DataFrame:
        """Concept mappings for the distinct codes in use. Stays small regardless of the number of facts."""
        return materialize(
            build_code_map_for(
                get_distinct_codes(filter_fact_records(self.records)), self.vocabulary
            ),
            "code-map",
        )

    @cached_property
    def entities(self) -> DataFrame:
        return number_rows(
            classify_entities(self.records), "row_id", LOAD_ORDER, within="destination"
        )

    @cached_property
    def person_keys(self) -> DataFrame:
        return build_crosswalk(self.entities, "person")

    @cached_property
    def triaged_visits(self) -> DataFrame:
        return classify_visits(self.records, self.person_keys)

    @cached_property
    def visits(self) -> DataFrame:
        providers = build_crosswalk(self.entities, "provider")
        care_sites = build_crosswalk(self.entities, "care_site")
        linked_visits = join_provider_and_care_site(
            self.triaged_visits, providers, care_sites
        )
        return number_rows(linked_visits, "row_id", LOAD_ORDER, within="destination")

    def link_persons(self, facts: DataFrame) -> DataFrame:
        """Add `person_id`, which is null for facts with no matching person."""
        return lookup(facts, self.person_keys, ["patient_key"])

    def link_visits(self, facts: DataFrame) -> DataFrame:
        """Add `visit_occurrence_id`. Facts whose visit was not loaded are kept with a null visit id."""
        visit_keys = build_crosswalk(self.visits, "visit_occurrence")
        fact_records = filter_fact_records(self.records)
        return lookup(
            facts, visit_keys, ["visit_key"], keys_like=fact_records, prefer_hash=True
        )

    @cached_property
    def triaged_facts(self) -> DataFrame:
        self._prepare("code_map", "person_keys")
        return classify_facts(self.records, self.person_keys, self.code_map)

    @cached_property
    def linked_facts(self) -> DataFrame:
        self._prepare("code_map", "visits")
        return self.link_visits(self.triaged_facts).drop("visit_key")

    @cached_property
    def facts(self) -> DataFrame:
        """Facts with ids assigned, partitioned by `destination` because most consumers read a single table."""
        return number_rows(
            self.linked_facts, "row_id", FACT_ORDER, within="destination", split=True
        )

    def ledger(self) -> ClassifiedRecords:
        """Return all classified records with ids and foreign keys populated."""
        return self._ledger(self.facts, self.visits)

    def dry_run(self) -> ClassifiedRecords:
        """Classify all records by destination, skipping the sorts that assign visit and fact ids."""
        null_id = "CAST(NULL AS bigint)"
        facts = with_exprs(
            self.triaged_facts, row_id=null_id, visit_occurrence_id=null_id
        )
        visits = with_exprs(
            self.triaged_visits,
            row_id=null_id,
            provider_id=null_id,
            care_site_id=null_id,
        )
        return self._ledger(facts, visits)

    def clinical_preview(self) -> dict[str, DataFrame]:
        """Return the clinical tables without visit and fact ids, for queries that do not need a persisted CDM."""
        classified = self.dry_run()
        facts = materialize(classified.facts, "facts", partition_by=["destination"])
        return replace(classified, facts=facts).clinical_tables()

    def study_preview(self) -> dict[str, DataFrame]:
        """Return all cohort and study inputs: `clinical_preview`, observation periods and the vocabulary."""
        cdm = {
            name: conform_to_schema(df, CDM_COLUMNS[name])
            for name, df in self.clinical_preview().items()
        }
        spans = periods.compute_event_spans(union_events(cdm, periods.PERIOD_SOURCES))
        return {
            **self.vocabulary,
            **cdm,
            "observation_period": spans.selectExpr(*periods.PERIOD_COLUMNS),
        }

    def _ledger(self, facts: DataFrame, visits: DataFrame) -> ClassifiedRecords:
        return ClassifiedRecords(
            self.entities,
            visits,
            facts,
            classify_other_records(self.records),
            self.vocabulary["concept"],
        )

    def _prepare(self, *steps: str) -> None:
        """Run independent steps concurrently."""
        run_concurrently(
            self.spark, (lambda step=step: getattr(self, step) for step in steps)
        )
