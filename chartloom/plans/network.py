"""Run a federated network study in which each site shares only aggregate results.

Each site counts the members with each baseline covariate per cohort and writes the counts as a results package.
Small counts are masked as a range. Pooling needs only the packages, so it can run wherever they are collected.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartloom.cohorts.definitions import STUDY_COHORTS, Cohort
from chartloom.cohorts.generate import generate_cohorts
from chartloom.functions.literals import to_ddl
from chartloom.operators.frames import conform_to_schema, exprs, union_all, with_exprs
from chartloom.operators.joins import lookup
from chartloom.runtime.filesystem import create_overwrite_writer
from chartloom.runtime.scratch import materialize
from chartloom.sources.database import Tables
from chartloom.studies.covariates import build_baseline_covariates

POOLED = "pooled"
MIN_CELL_COUNT = 5

_COHORT_ID_COLUMN = "cohort_definition_id"
# Rows with a null `kind` hold only the cohort size.
_PACKAGE_COLUMNS = {
    _COHORT_ID_COLUMN: "int",
    "kind": "string",
    "concept_id": "bigint",
    "members": "bigint",
    "persons_low": "bigint",
    "persons_high": "bigint",
}


def run_at_site(
    cdm: Tables,
    site: str,
    results_dir: str,
    least_count: int = MIN_CELL_COUNT,
    cohorts: Sequence[Cohort] = STUDY_COHORTS,
) -> None:
    """Write the site's results package to `<results_dir>/packages/site=<site>`, overwriting only that partition.

    Cohorts with fewer than `least_count` members are suppressed entirely. Covariate counts below that threshold
    are masked as the range from 1 to `least_count - 1`.
    """
    if site == POOLED or not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", site):
        raise ValueError(
            f"a site's name consists of letters, digits, _ and -, and is not '{POOLED}': {site!r}"
        )
    members = materialize(generate_cohorts(cdm, *cohorts), "members")
    cohort_sizes = members.groupBy(_COHORT_ID_COLUMN).agg(
        *exprs("count(DISTINCT subject_id) AS members")
    )
    reportable_cohorts = cohort_sizes.where(f"members >= {int(least_count)}")
    counts = (
        build_baseline_covariates(cdm, members)
        .groupBy(_COHORT_ID_COLUMN, "kind", "concept_id")
        .count()
    )
    masked_counts = with_exprs(
        lookup(
            counts, reportable_cohorts, [_COHORT_ID_COLUMN], "inner", keys_like=members
        ),
        persons_low=f"if(count < {int(least_count)}, 1, count)",
        persons_high=f"greatest(count, {int(least_count) - 1})",
    )
    package = conform_to_schema(
        union_all([reportable_cohorts, masked_counts]), _PACKAGE_COLUMNS
    )
    create_overwrite_writer(package).parquet(f"{results_dir}/packages/site={site}")


def pool(spark: SparkSession, results_dir: str) -> DataFrame:
    """Return covariate counts and proportions for each site, plus their totals under the site 'pooled'.

    The pooled denominator includes every site that reported the cohort, even those without the covariate.
    """
    packages = spark.read.schema(
        to_ddl({**_PACKAGE_COLUMNS, "site": "string"})
    ).parquet(f"{results_dir}/packages")
    sizes = (
        packages.where("kind IS NULL")
        .groupBy(_COHORT_ID_COLUMN)
        .agg(*exprs("sum(members) AS members"))
    )
    counts = packages.where("kind IS NOT NULL")
    sums = exprs("sum(persons_low) AS persons_low", "sum(persons_high) AS persons_high")
    pooled = lookup(
        counts.groupBy(_COHORT_ID_COLUMN, "kind", "concept_id").agg(*sums),
        sizes,
        [_COHORT_ID_COLUMN],
        keys_like=counts,
    )
    share_exprs = (
        "persons_low / members AS share_low",
        "persons_high / members AS share_high",
    )
    all_rows = union_all([counts, with_exprs(pooled, site=f"'{POOLED}'")])
    return all_rows.selectExpr("site", *_PACKAGE_COLUMNS, *share_exprs)
