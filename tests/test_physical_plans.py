"""Test the physical plan properties that determine whether a job scales to large data."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from chartloom.conversion.records import extract_records
from chartloom.conversion.resources import line_texts
from chartloom.conversion.run import Conversion
from chartloom.derived.eras import expand_to_ingredients
from chartloom.queries import discover_queries
from chartloom.runtime.scratch import materialize
from chartloom.schemas.cdm import DRUG
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries
from tests.research import make_database, make_event

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
JIT_BYTECODE_LIMIT = 8000


def explain_plan(df, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "check_dates",
        "cohort_hypertension_adults",
        "condition_prevalence",
        "missing_references",
        "outcomes_by_provider",
        "self_controlled_case_series",
    ],
)
def test_plans_at_scale_broadcast_only_hot_keys_and_avoid_cross_joins(
    large_spark, sample, name
):
    plan = explain_plan(discover_queries()[name](large_spark, sample))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) <= {"key_hash"}
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan)
    assert not re.search(
        r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)", plan
    ), "a window without partitions"


def test_filters_do_not_duplicate_json_parsing(spark, sample):
    records_df = extract_records(
        line_texts(Database(spark, sample)["export_lines"]),
        ["Observation", "Condition"],
    )
    assert (
        explain_plan(
            records_df.where("fault IS NULL AND patient_key IS NOT NULL")
        ).count("from_json(")
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    plan = explain_plan(
        discover_queries()["cohort_type2_diabetes"](spark, sample), "formatted"
    )
    columns = "person_id:bigint,condition_concept_id:bigint,condition_start_date:date"
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "EqualTo(ancestor_concept_id,201826)" in plan


def test_per_record_codegen_stays_below_jit_bytecode_limit(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    deliveries = Deliveries.open(session, sample)
    facts_df = Conversion.of(deliveries, Database(session, sample)).linked_facts
    for df in (extract_records(line_texts(deliveries.lines)), facts_df):
        assert (
            max(
                map(
                    int,
                    re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")),
                )
            )
            < JIT_BYTECODE_LIMIT
        )


def test_hierarchy_counts_at_scale_scan_events_only_to_materialize_aggregates(
    large_spark, sample
):
    assert "measurement" not in explain_plan(
        discover_queries()["concept_hierarchy_counts"](large_spark, sample), "formatted"
    )


def test_unused_vocabulary_does_not_force_shuffle_of_exposures(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    products_df = session.range(100_000).selectExpr(
        "id AS drug_concept_id", "xxhash64(id) AS concept_id"
    )
    exposures_df = make_database(session, tmp_path, [make_event(DRUG, 1, 5, 0)])[
        "drug_exposure"
    ]
    expanded_df = expand_to_ingredients(
        exposures_df, materialize(products_df, "products")
    )
    assert (
        "Exchange hashpartitioning" not in explain_plan(expanded_df)
        and expanded_df.count() == 1
    )
