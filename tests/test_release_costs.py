"""Test that writing a release does not require a full scan of the facts for each table."""

from __future__ import annotations

import pytest

from chartloom.conversion.facts import build_fact_table
from chartloom.conversion.run import Conversion
from chartloom.operators.numbering import number_rows
from chartloom.schemas.cdm import FACT_TABLES
from tests import clinic
from tests.clinic import fact, patient
from tests.support import make_df, track_rows_read, stage_total, collect_sorted


def test_each_fact_table_reads_only_its_own_facts(spark):
    codes = {
        "Condition": "disease",
        "Observation": "test",
        "Procedure": "surgery",
        "Device": "pump",
    }
    valid_facts = [
        fact(kind, resource_id, code)
        for kind, code in codes.items()
        for resource_id in ("a", "a", None)
    ]
    lines = [
        patient("ann"),
        *valid_facts,
        fact("Condition", "orphan", "disease", who="nobody"),
    ]
    facts_df = Conversion.of(
        clinic.make_deliveries(spark, {"a.ndjson": lines}), clinic.vocabulary(spark)
    ).facts
    with track_rows_read(spark) as get_rows_read:
        ids = [
            collect_sorted(build_fact_table(facts_df, table), table.id)
            for table in FACT_TABLES
        ]
    assert sorted(ids) == [[]] * 2 + [[(1,), (2,), (3,)]] * 4
    assert get_rows_read() == len(valid_facts)


EDGE_CASE_ROWS = [
    (part, pos) for part in ("a", "b/c", "007", None) for pos in (None, 1, *range(40))
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_number_rows_split_preserves_ids_without_increasing_peak_memory(
    large_spark, rows
):
    def run_numbering(split: bool) -> tuple[list[tuple], int]:
        unsorted_df = make_df(large_spark, "part string, pos int", rows)
        with stage_total(large_spark, "peakExecutionMemory") as get_peak_memory:
            numbered_df = number_rows(
                unsorted_df, "id", ["pos"], within="part", split=split
            )
        return collect_sorted(numbered_df, "part", "pos", "id"), get_peak_memory()

    (baseline_rows, baseline_memory), (split_rows, split_memory) = run_numbering(
        False
    ), run_numbering(True)
    assert split_rows == baseline_rows and len(split_rows) == len(rows)
    assert split_memory <= baseline_memory
