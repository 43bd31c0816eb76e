"""The cohort definition class and the predefined cohorts for the hypertension study."""

from __future__ import annotations

from dataclasses import dataclass

from chartloom.cohorts.inclusion import Rule, has_event, has_no_event, minimum_age
from chartloom.schemas.cdm import CONDITION, DRUG, MEASUREMENT, EventTable
from chartloom.schemas.concepts import (
    HYDROCHLOROTHIAZIDE,
    HYPERTENSION,
    TYPE_2_DIABETES,
)


@dataclass(frozen=True)
class Cohort:
    """A cohort definition. Criteria are applied in field order, which affects the result.

    Attributes:
        table, roots: Entry events are the rows of `table` whose concept is in `roots` or a descendant of one.
        first_ever_only: Keep only each person's first matching event before applying other criteria.
            If that event does not qualify, the person is excluded.
        min_age: Minimum age at entry, computed as the event year minus the year of birth.
        prior_days, post_days: Days of observation required before and after the event, within one period.
            Without a lookback window, a prevalent diagnosis that is new to the data is misclassified as incident.
        rules: Inclusion rules, all of which an event must satisfy.
        enters_once: Keep only each person's earliest qualifying event.
        ends_with_event: Exit the cohort when the event ends, if that is before the observation period ends.
        pad_days: Maximum gap in days, from one span's end to the next one's start, for merging a person's spans.
    """

    cohort_id: int
    name: str
    table: EventTable
    roots: tuple[int, ...]
    first_ever_only: bool = False
    min_age: int | None = None
    prior_days: int = 365
    post_days: int = 0
    rules: tuple[Rule, ...] = ()
    enters_once: bool = True
    ends_with_event: bool = False
    pad_days: int = 0


HYPERTENSION_ADULTS = Cohort(
    1, "hypertension_adults", CONDITION, (HYPERTENSION,), min_age=18
)
TYPE2_DIABETES = Cohort(2, "type2_diabetes", CONDITION, (TYPE_2_DIABETES,))
NEW_DRUG_USERS = Cohort(
    3, "new_drug_users", DRUG, (HYDROCHLOROTHIAZIDE,), first_ever_only=True
)

STUDY_COHORTS = (HYPERTENSION_ADULTS, TYPE2_DIABETES, NEW_DRUG_USERS)

SCREENED_HYPERTENSION = Cohort(
    4,
    "screened_hypertension",
    CONDITION,
    (HYPERTENSION,),
    rules=(
        minimum_age(18),
        has_no_event(CONDITION, (TYPE_2_DIABETES,)),
        has_event(MEASUREMENT, first_day=-180),
    ),
)

COHORTS_BY_NAME = {
    cohort.name: cohort for cohort in (*STUDY_COHORTS, SCREENED_HYPERTENSION)
}
