-- The rows and covariates on which propensity scores are fitted.
-- uses: cohort_hypertension_adults
SELECT DISTINCT
    subject_id,
    EXISTS (
        FROM set_events
        WHERE codeset_id = 3 AND person_id = subject_id AND start_date - cohort_start_date <= 90
    ) AS treated,
    (year(cohort_start_date) - year_of_birth)::INTEGER AS age,
    gender_concept_id = 8532 AS female,
    EXISTS (
        FROM set_events WHERE codeset_id = 2 AND person_id = subject_id AND start_date < cohort_start_date
    ) AS prior_diabetes,
    (
        SELECT count(*) FROM visit_occurrence
        WHERE person_id = subject_id AND cohort_start_date - visit_start_date BETWEEN 1 AND 365
    ) AS prior_visits
FROM cohort_hypertension_adults JOIN person ON person.person_id = subject_id
WHERE NOT EXISTS (FROM set_events
    WHERE codeset_id = 3 AND person_id = subject_id AND start_date < cohort_start_date)
