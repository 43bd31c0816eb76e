-- uses: person, condition_occurrence, observation_period
-- uses: cohort_hypertension_adults
SELECT subject_id, person_source_value, cohort_start_date, cohort_end_date
FROM cohort_hypertension_adults JOIN person ON person_id = subject_id
