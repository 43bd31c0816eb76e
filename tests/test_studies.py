"""Test analyses with no SQL equivalent against brute-force results, known effects and held-out data."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from chartloom.cli import main
from chartloom.crosscheck import load_statement
from chartloom.operators.regression import (
    fit_logistic,
    sigmoid_sql,
    with_sparse_features,
)
from chartloom.plans.queries import validate_model_externally
from chartloom.schemas.cdm import CONDITION, DRUG, MEASUREMENT
from chartloom.schemas.concepts import (
    HYDROCHLOROTHIAZIDE,
    HYPERTENSION,
    TYPE_2_DIABETES,
)
from chartloom.sources.database import Database
from chartloom.studies import case_series, characterisation, effect, prediction, queries
from chartloom.studies.matching import match_on_score, compute_standardised_differences
from chartloom.studies.risk_model import RiskModel, extract_person_features
from tests.research import below, concept, make_database, make_event, period, person
from tests.support import (
    BASE_DATE,
    assert_same_rows,
    day,
    make_df,
    table,
    collect_sorted,
)


def test_rate_ratios_solve_likelihood_equation_for_daily_counts(
    spark, sample, sample_sql
):
    count_columns = (
        "exposed_days",
        "unexposed_days",
        "event_days",
        "exposed_event_days",
    )
    cases = defaultdict(list)
    for ingredient, *days in collect_sorted(
        sample_sql.expected("case_series_cases"),
        "ingredient_concept_id",
        *count_columns,
    ):
        cases[ingredient].append(days)

    results = collect_sorted(queries.self_controlled_case_series(spark, sample))
    assert [row[0] for row in results] == sorted(cases)
    for ingredient, *totals, ratio in results:
        assert totals == [
            len(cases[ingredient]),
            *map(sum, zip(*cases[ingredient], strict=True)),
        ]
        assert (ratio is None) == (totals[4] in (0, totals[3]))
        if ratio is not None:
            expected = sum(
                n * ratio * e / (ratio * e + u) for e, u, n, _ in cases[ingredient]
            )
            assert expected == pytest.approx(totals[4], rel=1e-11)


def test_case_series_counts_distinct_days_within_observation_periods(spark):
    def make_intervals(rows):
        dated_rows = [
            (person_id, day(start), day(end), 7) for person_id, start, end in rows
        ]
        return make_df(
            spark,
            "person_id int, start_date date, end_date date, concept_id int",
            dated_rows,
        )

    periods = make_intervals(
        [(1, 0, 9), (1, 5, 19), (1, 30, 39), (1, 90, 50), (2, 0, 9), (3, 0, 9)]
    )
    eras = make_intervals([(1, 15, 30), (1, 8, 2), (2, -5, 20), (3, 0, 4)])
    events = make_df(
        spark,
        "person_id int, day date",
        [(1, day(d)) for d in (0, 15, 15, 25, 30, 31)] + [(2, day(1))],
    )
    ((*totals, ratio),) = collect_sorted(
        case_series.estimate_rate_ratios(
            case_series.summarise_case_exposure(periods, events, eras)
        )
    )
    assert totals == [7, 1, 6, 24, 4, 2]
    assert ratio == pytest.approx((2 / 6) / (2 / 24), rel=1e-12)


def test_propensity_scores_match_newtons_method(spark, sample, sample_sql):
    scored = queries.propensity_scores(spark, sample).toArrow()
    assert_same_rows(
        scored.drop_columns("score"), sample_sql.expected("treatment_choices")
    )

    columns = {
        name: scored[name].to_numpy().astype(float) for name in scored.column_names
    }
    covariates = [
        columns["age"] / 10,
        columns["female"],
        columns["prior_diabetes"],
        np.log1p(columns["prior_visits"]),
    ]
    design = np.column_stack([np.ones(scored.num_rows), *covariates])
    ridge = np.diag([0, 1, 1, 1, 1])
    weights = np.zeros(5)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - columns["treated"]) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design + ridge, gradient
        )
    assert columns["score"] == pytest.approx(probs, abs=1e-7)


@pytest.mark.parametrize("label", [False, True])
def test_single_class_fit_predicts_that_class_with_probability_one(spark, label):
    examples = spark.range(3).selectExpr(
        "array(double(id)) AS features", f"{label} AS label", "1L AS weight"
    )
    fit = fit_logistic(examples, 1, 1.0)
    assert spark.range(1).selectExpr(sigmoid_sql(f"{fit.intercept}D")).first()[
        0
    ] == float(label)


def test_sparse_fit_converges_with_small_valued_singleton_features(spark):
    singleton_sql = "struct(int(id + 1) AS slot, power(10, -(id % 6)) AS value)"
    entries_sql = (
        f"array(struct(0 AS slot, id % 7 - 3D AS value), {singleton_sql}) AS entries"
    )
    examples = spark.range(0, 600, 1, 2).selectExpr(
        entries_sql, "id % 7 > id % 5 AS label", "1L AS weight"
    )
    fit = fit_logistic(with_sparse_features(examples, 601), 601, penalty=50.0)

    ids = np.arange(600)
    design = np.column_stack([ids % 7 - 3, np.diag(10.0 ** -(ids % 6))])
    errors = 1 / (1 + np.exp(-design @ fit.coefficients - fit.intercept)) - (
        ids % 7 > ids % 5
    )
    assert design.T @ errors + 50 * np.array(fit.coefficients) == pytest.approx(
        0, abs=0.05
    )


def test_approx_distinct_counts_are_close_to_exact_counts(spark, sample, sample_sql):
    exact_rows = collect_sorted(sample_sql.run(f"""
            SELECT family_id, year(start_date), count(*), count(DISTINCT person_id)
            FROM ({load_statement("family_events")}) GROUP BY ALL"""))
    approx_rows = collect_sorted(queries.approx_persons_per_concept(spark, sample))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    errors = [
        (abs(approx[3] - exact[3]), exact[3])
        for approx, exact in zip(approx_rows, exact_rows, strict=True)
    ]
    assert all(error <= max(2, 0.05 * exact_count) for error, exact_count in errors)
    assert min(row[3] for row in approx_rows) >= 1


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    groups = {
        (1, 0): [rng.lognormvariate(0, 2) for _ in range(6000)] + [-1.0, 1e9],
        (1, 5): [2.5],
        (2, 5): [1.0] * 9 + [3.0],
    }
    rows = [
        (concept_id, unit or rng.choice([0, None]), value)
        for (concept_id, unit), values in groups.items()
        for value in values
    ]
    rows += [(1, 5, None), (1, 5, "NaN"), (0, 5, 1.0), (3, 5, None)]
    columns = ("measurement_concept_id", "unit_concept_id", "value_as_number")
    measurements = table(
        spark, "measurement", [dict(zip(columns, row, strict=True)) for row in rows]
    )

    results = collect_sorted(
        characterisation.summarise_measurements(measurements.repartition(5))
    )
    assert [row[:2] for row in results] == list(groups)
    for concept_id, unit, n, min_value, max_value, *quantiles in results:
        values = sorted(groups[concept_id, unit])
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for prob, value in zip((0.1, 0.25, 0.5, 0.75, 0.9), quantiles, strict=True):
            assert (
                value
                in values[
                    max(math.floor((prob - 0.01) * n) - 1, 0) : math.ceil(
                        (prob + 0.01) * n
                    )
                ]
            )


INDEX_DAY = (date(2018, 1, 1) - BASE_DATE).days
SUGAR, OTHER_DRUG, UNRELATED_DRUG = 50, 60, 61
NEGATIVE_CONTROLS = (70, 71, 72, 73)
EFFECT_QUESTION = effect.EffectQuestion(
    HYDROCHLOROTHIAZIDE, OTHER_DRUG, TYPE_2_DIABETES
)
VOCABULARY = [
    row
    for concept_id in (
        HYPERTENSION,
        TYPE_2_DIABETES,
        HYDROCHLOROTHIAZIDE,
        OTHER_DRUG,
        UNRELATED_DRUG,
    )
    for row in (
        concept(
            concept_id,
            "Condition" if concept_id in (HYPERTENSION, TYPE_2_DIABETES) else "Drug",
        ),
        below(concept_id, concept_id),
    )
]


def generate_population(seed: int, flip_held_out: bool = False) -> list:
    """Generate people whose diabetes risk rises with age, glucose and hypertension, plus a few edge cases."""
    rng, rows = random.Random(seed), list(VOCABULARY)
    for n in range(1, 1201):
        age = rng.randrange(20, 85)
        glucose_z = rng.gauss(0, 1)
        is_hypertensive = rng.random() < 0.3
        has_outcome = rng.random() < 1 / (
            1 + math.exp(2 - (age - 50) / 25 - 0.8 * glucose_z - 0.7 * is_hypertensive)
        )
        value = {0: 1e9, 1: None, 2: math.nan}.get(n % 50, 100 + 15 * glucose_z)
        rows += [person(n, None if n % 97 == 0 else 2018 - age), period(n, 0, 4000)]
        rows += [
            make_event(MEASUREMENT, n, SUGAR, INDEX_DAY - 30, value_as_number=value)
        ]
        rows += [
            make_event(CONDITION, n, HYPERTENSION, INDEX_DAY - 400)
        ] * is_hypertensive
        if has_outcome != (flip_held_out and n % 3 == 0):
            rows += [
                make_event(CONDITION, n, TYPE_2_DIABETES, INDEX_DAY + n),
                make_event(MEASUREMENT, n, SUGAR, INDEX_DAY, value_as_number=300),
            ]
    ineligible = [
        person(2001),
        period(2001, 0, 4000),
        make_event(CONDITION, 2001, TYPE_2_DIABETES, INDEX_DAY - 1),
    ]
    return [
        *rows,
        rows[len(VOCABULARY)],
        *ineligible,
        person(2002),
        period(2002, 0, 2000),
        period(2002, 2001, 4000),
    ]


def area_under_roc(scored) -> float:
    positives, negatives = (
        [risk for outcome, risk in scored if outcome == label]
        for label in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("prediction")
    cdm = make_database(spark, folder / "cdm", generate_population(1))
    return (
        queries.predict_diabetes_onset(spark, cdm.folder, str(folder / "model")),
        folder / "model",
    )


def test_model_discrimination_and_calibration_on_held_out_set(trained):
    scored, model_dir = trained
    assert collect_sorted(scored.where("risk BETWEEN 0 AND 1"), "person_id") == list(
        zip(range(1, 1201))
    )
    held_out = collect_sorted(scored.where("held_out"), "outcome", "risk")
    assert area_under_roc(held_out) > 0.72
    assert abs(np.mean([risk - outcome for outcome, risk in held_out])) < 0.05
    (report,) = model_dir.glob("held_out_quality/*.json")
    assert json.loads(report.read_text())["area_under_roc"] == pytest.approx(
        area_under_roc(held_out)
    )


def test_no_leakage_from_held_out_outcomes_or_data_on_or_after_index_date(
    spark, trained, tmp_path
):
    flipped = queries.predict_diabetes_onset(
        spark,
        make_database(
            spark, tmp_path, generate_population(1, flip_held_out=True)
        ).folder,
    )
    assert_same_rows(
        flipped.select("person_id", "risk"), trained[0].select("person_id", "risk")
    )


def test_saved_model_scores_external_site(spark, trained, tmp_path):
    model = RiskModel.load(spark, str(trained[1]))
    scored = prediction.apply_model(
        make_database(spark, tmp_path, generate_population(2)),
        prediction.DIABETES_IN_FIVE_YEARS,
        model,
    )
    assert area_under_roc(collect_sorted(scored, "outcome", "risk")) > 0.72


def test_internal_validation_report_equals_metrics_saved_at_training(
    spark, trained, tmp_path
):
    model_dir = trained[1]
    path_args = [
        "--cdm",
        str(model_dir.parent / "cdm"),
        "--model",
        str(model_dir),
        "--results",
        str(tmp_path),
    ]
    assert main(["validate", *path_args, "--site", "a/b", "--at-home"], spark) == 0
    (report,), (training_report,) = tmp_path.glob(
        "validation/*/*.json"
    ), model_dir.glob("held_out_quality/*.json")
    assert json.loads(report.read_text()) == pytest.approx(
        json.loads(training_report.read_text())
    )


def test_external_validation_computes_metrics_per_site(spark, sample):
    rows_by_site = defaultdict(list)
    for site, *row in collect_sorted(validate_model_externally(spark, sample)):
        rows_by_site[site].append(row)
    assert rows_by_site.keys() == {"stored", "converted"} and all(
        row[0] % 3 == 0 for row in rows_by_site["stored"]
    )
    for rows in rows_by_site.values():
        ids, outcomes, risks, *metrics = zip(*rows, strict=True)
        auc = (
            area_under_roc([row[1:3] for row in rows])
            if len(set(outcomes)) == 2
            else None
        )
        assert len(set(ids)) == len(ids) and 0 <= min(risks) <= max(risks) <= 1
        for actual, expected in zip(
            metrics, (auc, np.mean(outcomes), np.mean(risks)), strict=True
        ):
            assert list(set(actual)) == [pytest.approx(expected)]


@pytest.fixture(scope="module")
def confounded(spark, tmp_path_factory):
    """Build a study with a true rate ratio of 2, where age raises treatment odds and every outcome rate."""
    rng, rows = random.Random(3), list(VOCABULARY)
    for n in range(1, 4001):
        age = rng.randrange(30, 90)
        treated = rng.random() < 1 / (1 + math.exp((60 - age) / 12))
        rows += [
            person(n, 2016 - age),
            period(n, 0, 2000),
            make_event(CONDITION, n, HYPERTENSION, 100),
        ]
        rows += [
            make_event(DRUG, n, HYDROCHLOROTHIAZIDE if treated else OTHER_DRUG, 400)
        ]
        for diagnosis in (TYPE_2_DIABETES, *NEGATIVE_CONTROLS):
            rate = (
                math.exp((age - 60) / 15)
                / 6000
                * (2 if treated and diagnosis == TYPE_2_DIABETES else 1)
            )
            onset = 401 + int(rng.expovariate(rate))
            rows += [
                make_event(
                    CONDITION, n, diagnosis, 50 if n % 40 == 0 else min(onset, 9000)
                )
            ]
    concurrent_exposure = [
        person(5001),
        period(5001, 0, 2000),
        make_event(DRUG, 5001, HYDROCHLOROTHIAZIDE, 400),
        make_event(DRUG, 5001, OTHER_DRUG, 400),
    ]
    insufficient_washout = [
        person(5002),
        period(5002, 0, 2000),
        make_event(DRUG, 5002, OTHER_DRUG, 300),
        make_event(DRUG, 5002, HYDROCHLOROTHIAZIDE, 400),
    ]
    missing_birth_year = [
        person(5003, None),
        period(5003, 0, 2000),
        make_event(DRUG, 5003, OTHER_DRUG, 400),
    ]
    unrelated_exposures = [
        make_event(DRUG, n, UNRELATED_DRUG, 300) for n in range(1, 100)
    ]
    rows += (
        concurrent_exposure
        + insufficient_washout
        + missing_birth_year
        + unrelated_exposures
    )
    rows += [concept(control, "Condition") for control in NEGATIVE_CONTROLS]
    cdm = make_database(spark, tmp_path_factory.mktemp("confounded"), rows)
    return effect.MatchedStudy(
        cdm, replace(EFFECT_QUESTION, negative_controls=NEGATIVE_CONTROLS)
    )


def assert_matching_is_maximal(rows):
    """Assert that all pairs are valid and no more can be formed. Rows are (id, arm, log odds, partner id)."""
    people = {person_id: rest for person_id, *rest in rows}
    caliper = 0.2 * np.std([log_odds for _, log_odds, _ in people.values()], ddof=1)
    unmatched = []
    for person_id, (arm, log_odds, partner_id) in people.items():
        if partner_id is None:
            unmatched.append((log_odds, arm))
        else:
            assert people[partner_id][0] != arm and people[partner_id][2] == person_id
            assert abs(people[partner_id][1] - log_odds) <= caliper
    assert all(
        b[0] - a[0] > caliper for a, b in pairwise(sorted(unmatched)) if a[1] != b[1]
    )


def test_matching_pairs_opposite_arms_within_caliper_and_is_maximal(spark, confounded):
    rows = collect_sorted(
        confounded.people, "person_id", "treated", "log_odds", "partner_id"
    )
    assert [row[0] for row in rows] == list(range(1, 4001))
    assert_matching_is_maximal(rows)

    rng = random.Random(8)
    sparse = [(n, rng.random() < 0.5, round(rng.gauss(0, 1), 1)) for n in range(70)]
    for people in (sparse, [(n, n < 3, 0.5) for n in range(8)]):
        scored = make_df(
            spark, "person_id bigint, treated boolean, log_odds double", people
        )
        assert_matching_is_maximal(
            collect_sorted(match_on_score(scored, 0.2).drop("is_matched"))
        )


def test_matching_balances_confounder_and_recovers_true_effect(
    spark, confounded, tmp_path
):
    results = Database(spark, tmp_path)
    confounded.save(results)
    estimates = {
        row.outcome_concept_id: row for row in results["effect_estimates"].collect()
    }
    estimate = estimates.pop(TYPE_2_DIABETES)
    diagnostics = results["study_diagnostics"].first()
    assert diagnostics.max_difference_before > 1
    assert diagnostics.max_difference_after < 0.1
    assert (
        diagnostics.controls == len(NEGATIVE_CONTROLS)
        and abs(diagnostics.log_bias) < 0.15
    )
    assert (
        1.5 < estimate.ci_low < 2 < estimate.ci_high < 2.7 < estimate.crude_rate_ratio
    )
    assert estimate.calibrated_ci_low < 2 < estimate.calibrated_ci_high
    assert tuple(sorted(estimates)) == NEGATIVE_CONTROLS
    assert all(
        row.negative_control and 0.75 < row.rate_ratio < 1.33
        for row in estimates.values()
    )


def test_sample_study_members_and_counts_match_reference_sql(spark, sample, sample_sql):
    study = effect.MatchedStudy(Database(spark, sample), effect.THIAZIDE_AND_DIABETES)
    assert_same_rows(
        study.members().drop("score", "partner_id"),
        sample_sql.expected("compared_new_users"),
    )
    members = collect_sorted(
        study.members().selectExpr(
            "subject_id", "arm", "ln(score / (1 - score))", "partner_id"
        )
    )
    assert_matching_is_maximal(members)

    expected = Counter()
    matched_ids = {
        person_id for person_id, *_, partner_id in members if partner_id is not None
    }
    for outcome, person_id, arm, is_case, days in collect_sorted(
        sample_sql.expected("follow_up_by_outcome")
    ):
        for group in (arm, f"matched_{arm}")[: 1 + (person_id in matched_ids)]:
            counts = {"persons": 1, "cases": is_case, "days": days}
            expected.update(
                {(outcome, f"{group}_{name}"): n for name, n in counts.items()}
            )
    estimates = study.estimates()
    counts = [
        name
        for name in estimates.columns
        if name.endswith(("persons", "cases", "days"))
    ]
    actual = collect_sorted(
        estimates.unpivot("outcome_concept_id", counts, "name", "n")
    )
    assert Counter({(outcome, name): n for outcome, name, n in actual}) == expected


def test_balance_uses_original_units_and_includes_rare_covariates_and_measurement_indicators(
    spark, tmp_path
):
    ages = {1: 40, 2: 60, 3: 50, 4: 50, 5: 30, 6: 50, 7: 40, 8: 40}
    rows = [person(person_id, 2016 - age) for person_id, age in ages.items()]
    rows += [
        make_event(CONDITION, person_id, diagnosis, 0)
        for person_id in ages
        for diagnosis in range(1000, 1250)
    ]
    rows += [make_event(CONDITION, 1, 7, 0)]
    rows += [
        make_event(MEASUREMENT, person_id, SUGAR, 0, value_as_number=x)
        for person_id, x in {1: 90, 2: 110, 5: 130}.items()
    ]
    people = make_df(
        spark,
        "person_id bigint, index_date date, treated boolean, is_matched boolean",
        [
            (person_id, day(400), person_id <= 4, person_id in (3, 6))
            for person_id in ages
        ],
    )
    features = extract_person_features(make_database(spark, tmp_path, rows), people)
    balance = {
        row[0]: row[3:]
        for row in collect_sorted(compute_standardised_differences(features, people))
    }
    assert len(balance) == 256
    assert balance["age"] == pytest.approx((50, 40, 50, 50, 10 / math.sqrt(50), 0))
    assert balance["condition 7"] == pytest.approx(
        (0.25, 0, 0, 0, 0.25 / math.sqrt(3 / 32), 0)
    )
    assert balance[f"measurement {SUGAR}"] == (
        100,
        130,
        None,
        None,
        pytest.approx(-10 / math.sqrt(75)),
        0,
    )
    assert balance[f"measurement {SUGAR} was measured"][:2] == (0.5, 0.25)

    terms = RiskModel.fit(
        features, people.selectExpr("person_id", "treated AS label")
    ).terms
    coefficients = dict(collect_sorted(terms, "feature", "coefficient"))
    assert coefficients.keys() > balance.keys() and coefficients["condition 7"] > 0


def test_negative_controls_are_deduplicated_and_not_capped(spark, tmp_path):
    rows = [*VOCABULARY, person(1)]
    pairs = [
        (HYDROCHLOROTHIAZIDE, n) for n in (*range(120, 160), 120, TYPE_2_DIABETES)
    ] + [(OTHER_DRUG, 100)]
    control_rows = [
        ("negative_controls", {"drug_concept_id": a, "outcome_concept_id": b})
        for a, b in pairs
    ]
    for name, cdm_rows, controls in [
        ("unlisted", rows, ()),
        ("listed", rows + control_rows, range(120, 160)),
    ]:
        study = effect.MatchedStudy(
            make_database(spark, tmp_path / name, cdm_rows), EFFECT_QUESTION
        )
        assert collect_sorted(study.outcomes) == [
            *((n, True) for n in controls),
            (TYPE_2_DIABETES, False),
        ]


def test_time_at_risk_ends_at_onset_and_excludes_prevalent_cases(spark):
    cohort_rows = [(n, n < 5, n in (1, 5), day(0), day(100)) for n in range(1, 6)]
    schema = "person_id int, treated boolean, is_matched boolean, index_date date, end_date date"
    onsets = [
        (1, 7, day(0)),
        (2, 7, day(40)),
        (3, 7, day(101)),
        (5, 7, day(100)),
        (9, 7, day(5)),
    ]
    rates = effect.compare_rates(
        make_df(spark, schema, cohort_rows),
        make_df(
            spark, "person_id int, outcome_concept_id int, onset_date date", onsets
        ),
        make_df(spark, "outcome_concept_id int", [(7,), (8,)]),
    )
    assert collect_sorted(rates) == [
        (
            7,
            3,
            1,
            240,
            1,
            1,
            100,
            pytest.approx(100 / 240),
            0,
            0,
            0,
            1,
            1,
            100,
            None,
            None,
            None,
        ),
        (8, 4, 0, 400, 1, 0, 100, None, 1, 0, 100, 1, 0, 100, None, None, None),
    ]
