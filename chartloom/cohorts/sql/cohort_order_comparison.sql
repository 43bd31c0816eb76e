-- uses: cohort_hypertension_adults
SELECT DISTINCT
    person_id AS subject_id,
    first_date AS first_diagnosis_date,
    cohort_start_date AS first_qualifying_date,
    if(cohort_start_date IS NULL, 'neither', if(cohort_start_date = first_date, 'both', 'filter_first_only'))
        AS membership,
    (cohort_start_date - first_date)::INTEGER AS shift_days
FROM set_events LEFT JOIN cohort_hypertension_adults AS member ON member.subject_id = person_id
WHERE codeset_id = 1
