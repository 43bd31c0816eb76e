-- uses: study_cohorts
WITH days AS (
    SELECT subject_id, cohort_start_date,
        unnest(range(least(365, cohort_end_date - cohort_start_date + 1)))::INTEGER + cohort_start_date AS day
    FROM study_cohorts WHERE cohort_definition_id = 3
), supply AS (
    SELECT person_id, drug_exposure_start_date AS first_day,
        coalesce(drug_exposure_end_date - drug_exposure_start_date + 1, days_supply, 1) AS length
    FROM drug_exposure JOIN concept_sets ON concept_id = drug_concept_id AND codeset_id = 3
)
SELECT
    subject_id,
    cohort_start_date,
    count(DISTINCT day)::INTEGER AS window_days,
    count(DISTINCT day) FILTER (day - first_day BETWEEN 0 AND length - 1)::INTEGER AS covered_days,
    covered_days / window_days AS share_covered
FROM days LEFT JOIN supply ON person_id = subject_id
GROUP BY subject_id, cohort_start_date
