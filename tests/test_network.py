"""Tests that the network study suppresses small cell counts and pools results using only site packages."""

from __future__ import annotations

import pytest

from chartloom.cli import main
from chartloom.plans import network, queries
from chartloom.schemas.cdm import CONDITION, MEASUREMENT
from chartloom.schemas.concepts import HYPERTENSION, TYPE_2_DIABETES
from tests.research import concept, make_database, make_event, period, person
from tests.support import DuckDbClient, assert_same_rows, collect_sorted


def build_site_rows(cohort_size: int, persons_per_test: dict[int, int]) -> list:
    """Build rows for hypertensive adults, two with diabetes. The first `persons_per_test[id]` have that test twice."""
    rows = [concept(HYPERTENSION), concept(TYPE_2_DIABETES)]
    for person_id in range(cohort_size):
        rows += [
            person(person_id),
            period(person_id, 0, 900),
            make_event(CONDITION, person_id, HYPERTENSION, 400),
        ]
        rows += [
            make_event(MEASUREMENT, person_id, concept_id, 399)
            for concept_id, count in persons_per_test.items()
            if person_id < count
        ] * 2
    return rows + [
        make_event(CONDITION, person_id, TYPE_2_DIABETES, 400) for person_id in (0, 1)
    ]


def test_small_counts_are_masked_as_ranges_and_rerun_overwrites_only_its_site_package(
    spark, tmp_path
):
    results_dir = str(tmp_path / "results")
    north_cdm = make_database(
        spark, tmp_path / "north", build_site_rows(10, {7: 5, 8: 4})
    )
    network.run_at_site(north_cdm, "north", results_dir, least_count=2)
    network.run_at_site(
        make_database(spark, tmp_path / "untested", build_site_rows(5, {})),
        "007",
        results_dir,
    )
    assert (
        main(
            [
                "site-study",
                "--cdm",
                north_cdm.folder,
                "--site",
                "north",
                "--results",
                results_dir,
            ],
            spark,
        )
        == 0
    )
    assert main(["pool", "--results", results_dir], spark) == 0
    assert collect_sorted(DuckDbClient(results_dir).run("FROM network_study")) == [
        ("north", 1, "measurement", 7, 10, 5, 5, 0.5, 0.5),
        ("north", 1, "measurement", 8, 10, 1, 4, 0.1, 0.4),
        ("pooled", 1, "measurement", 7, 15, 5, 5, 1 / 3, 1 / 3),
        ("pooled", 1, "measurement", 8, 15, 1, 4, 1 / 15, 4 / 15),
    ]


@pytest.mark.parametrize("site", ["pooled", "../other", ""])
def test_rejects_reserved_or_unsafe_site_names(site):
    with pytest.raises(ValueError):
        network.run_at_site({}, site, "unused")


def test_sample_site_results_match_reference_sql(spark, sample, sample_sql):
    study_df = queries.network_study(spark, sample).drop("share_low", "share_high")
    for site, query_name in {
        "stored": "site_results",
        "converted": "converted_site_results",
    }.items():
        assert_same_rows(
            study_df.where(f"site = '{site}'").drop("site"),
            sample_sql.expected(query_name),
        )
