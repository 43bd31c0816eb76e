-- uses: study_cohorts, ingredient_rollup
WITH history(kind, person_id, concept_id, day, row_id, value) AS (
    SELECT 'measurement', person_id, measurement_concept_id, measurement_date, measurement_id, value_as_number
    FROM measurement WHERE measurement_concept_id <> 0
    UNION ALL SELECT 'condition', person_id, condition_concept_id, condition_start_date, NULL, NULL
    FROM condition_occurrence WHERE condition_concept_id <> 0
    UNION ALL SELECT 'ingredient', person_id, ingredient_concept_id, start_date, NULL, NULL
    FROM ingredient_rollup
)
SELECT
    cohort_definition_id,
    subject_id,
    kind,
    concept_id,
    count(*) AS records,
    min(cohort_start_date - day)::INTEGER AS days_since_last,
    last(value ORDER BY day, row_id) FILTER (value IS NOT NULL) AS latest_value
FROM study_cohorts JOIN history ON person_id = subject_id
WHERE cohort_start_date - day BETWEEN 1 AND 365
GROUP BY ALL
