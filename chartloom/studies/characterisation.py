"""Database characterisation: summary statistics on the population, observation time and clinical records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.derived.events import select_events, union_events
from chartloom.derived.periods import read_observation_periods
from chartloom.functions.bitsets import id_bit, id_block
from chartloom.functions.ratios import DAYS_PER_YEAR
from chartloom.operators.frames import exprs
from chartloom.operators.intervals import collapse_intervals
from chartloom.operators.joins import lookup
from chartloom.schemas.cdm import CONDITION
from chartloom.sources.database import Tables
from chartloom.vocabulary.hierarchy import expand_to_ancestors

_DURATION_DAYS = "datediff(end_date, start_date)"

# 2^14 registers give a relative standard error of about 0.8%, and near-exact counts at low cardinality.
_SKETCH_LOG_SIZE = 14
# The rank error of a reported quantile is at most 1/accuracy of the group size.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (10, 25, 50, 75, 90)


def summarise_observation(cdm: Tables) -> DataFrame:
    """Summarise observation period lengths in one row. Reversed periods are counted but otherwise excluded."""
    person_stats = (
        read_observation_periods(cdm)
        .selectExpr(
            "person_id", f"if({_DURATION_DAYS} >= 0, {_DURATION_DAYS}, NULL) AS span"
        )
        .groupBy("person_id")
        .agg(
            *exprs(
                "count(span) AS periods",
                "count_if(span IS NULL) AS reversed",
                "sum(span) AS days",
                "min(span) AS shortest",
                "max(span) AS longest",
            )
        )
    )
    return person_stats.selectExpr(
        "coalesce(sum(periods), 0) AS periods",
        "coalesce(sum(reversed), 0) AS reversed_periods",
        "count(longest) AS persons",
        f"try_divide(sum(days), sum(periods)) / {DAYS_PER_YEAR}D AS mean_years",
        "min(shortest) AS shortest_days",
        "count_if(longest < 365) AS persons_under_year",
    )


def compute_prevalence(cdm: Tables, observed_days: int = 365) -> DataFrame:
    """Compute each diagnosis family's prevalence overall and among persons observed for at least `observed_days`.

    Briefly observed persons are less likely to have a recorded diagnosis, so the two can differ substantially.
    """
    persons = cdm["person"].selectExpr(
        "person_id", "true AS is_person", "false AS is_observed"
    )
    population = (
        persons.union(
            read_observation_periods(cdm).selectExpr(
                "person_id", "false", f"{_DURATION_DAYS} >= {int(observed_days)}"
            )
        )
        .groupBy("person_id")
        .agg(*exprs("any(is_person) AS is_person", "any(is_observed) AS is_observed"))
        .where("is_person")
    )
    denominators = population.selectExpr(
        "struct(count(*) AS everyone, count_if(is_observed) AS observed)"
    )
    mapped_conditions = select_events(cdm, CONDITION).where("concept_id <> 0")
    diagnoses = mapped_conditions.select("person_id", "concept_id").distinct()
    return (
        expand_to_ancestors(
            lookup(diagnoses, population, ["person_id"], "inner"),
            cdm["concept_ancestor"],
        )
        .select("family_id", "person_id", "is_observed")
        .distinct()
        .groupBy("family_id")
        .agg(*exprs("count(*) AS cases", "count_if(is_observed) AS observed_cases"))
        .withColumn("sizes", denominators.scalar())
        .selectExpr(
            "family_id AS concept_id",
            "cases",
            "sizes.everyone AS population",
            "cases / sizes.everyone AS prevalence",
            "observed_cases",
            "sizes.observed AS observed_population",
            "try_divide(observed_cases, sizes.observed) AS observed_prevalence",
        )
    )


def _build_person_bitmaps(events: DataFrame, *keys: str) -> DataFrame:
    """Aggregate events into a `records` count and a `persons` bitmap per key and `block` of person ids."""
    grouped = events.groupBy(*exprs(*keys, f"{id_block('person_id')} AS block"))
    return grouped.agg(
        *exprs("count(*) AS records", f"bit_or({id_bit('person_id')}) AS persons")
    )


def count_concept_usage(cdm: Tables) -> DataFrame:
    """Return (cdm_table, concept_id, records, persons) for each primary concept in the event tables, including 0."""
    agg_exprs = exprs("sum(records) AS records", "sum(bit_count(persons)) AS persons")
    keys = ("cdm_table", "concept_id")
    return (
        _build_person_bitmaps(union_events(cdm), *keys).groupBy(*keys).agg(*agg_exprs)
    )


def compute_hierarchy_counts(cdm: Tables) -> DataFrame:
    """Compute exact record and distinct person counts per concept, with and without its descendants.

    Events are pre-aggregated into person bitmaps per concept, so only the bitmaps fan out to ancestors.
    """
    bitmaps = _build_person_bitmaps(
        union_events(cdm).where("concept_id <> 0"), "concept_id"
    )
    count_exprs = {
        "records": "sum(if(family_id = concept_id, records, 0))",
        "persons": "sum(if(family_id = concept_id, bit_count(persons), 0))",
        "family_records": "sum(records)",
        "family_persons": "bit_count(bit_or(persons))",
    }
    return (
        expand_to_ancestors(bitmaps, cdm["concept_ancestor"])
        .groupBy("family_id", "block")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())))
        .groupBy(*exprs("family_id AS concept_id"))
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in count_exprs)))
    )


def estimate_hierarchy_counts(cdm: Tables) -> DataFrame:
    """Compute record counts and approximate distinct person counts per concept family and year.

    One HyperLogLog sketch per concept and year is merged up the hierarchy, which avoids shuffling person ids.
    """
    sketches = (
        union_events(cdm)
        .where("concept_id <> 0")
        .groupBy(*exprs("concept_id", "year(start_date) AS event_year"))
        .agg(
            *exprs(
                "count(*) AS records",
                f"hll_sketch_agg(person_id, {_SKETCH_LOG_SIZE}) AS persons",
            )
        )
    )
    return (
        expand_to_ancestors(sketches, cdm["concept_ancestor"])
        .groupBy(*exprs("family_id AS concept_id", "event_year"))
        .agg(
            *exprs(
                "sum(records) AS records",
                "least(hll_sketch_estimate(hll_union_agg(persons)), sum(records)) AS approx_persons",
            )
        )
    )


def count_population_by_year(cdm: Tables) -> DataFrame:
    """Count observed persons and person-days per calendar year, gender and ten-year age group.

    Overlapping periods are merged first. Age group -1 contains persons observed before their birth year.
    """
    periods = collapse_intervals(
        read_observation_periods(cdm).where("start_date <= end_date"), ["person_id"], 0
    )
    persons = cdm["person"].select("person_id", "gender_concept_id", "year_of_birth")
    first_day = "greatest(start_date, make_date(year, 1, 1))"
    last_day = "least(end_date, make_date(year, 12, 31))"
    age_group = "if(year < year_of_birth, -1, int((year - year_of_birth) div 10 * 10))"
    return (
        periods.selectExpr(
            "*", "explode(sequence(year(start_date), year(end_date))) AS year"
        )
        .groupBy("person_id", "year")
        .agg(*exprs(f"sum(datediff({last_day}, {first_day}) + 1) AS days"))
        .join(persons.where("year_of_birth IS NOT NULL").distinct(), "person_id")
        .groupBy(
            *exprs(
                "year AS calendar_year",
                "gender_concept_id",
                f"{age_group} AS age_group",
            )
        )
        .agg(*exprs("count(*) AS persons", "sum(days) AS person_days"))
    )


def summarise_measurements(measurement: DataFrame) -> DataFrame:
    """Compute the count, range and approximate quantiles of numeric values per measurement concept and unit."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in _PERCENTILES)
    return (
        measurement.where(
            "measurement_concept_id <> 0 AND value_as_number IS NOT NULL AND NOT isnan(value_as_number)"
        )
        .groupBy(
            *exprs(
                "measurement_concept_id",
                "coalesce(unit_concept_id, 0) AS unit_concept_id",
            )
        )
        .agg(
            *exprs(
                "count(*) AS n",
                "min(value_as_number) AS min_value",
                "max(value_as_number) AS max_value",
                f"percentile_approx(value_as_number, array({probabilities}), {_QUANTILE_ACCURACY}) AS quantiles",
            )
        )
        .selectExpr(
            "*",
            *(
                f"quantiles[{i}] AS p{percentile}"
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
        .drop("quantiles")
    )
