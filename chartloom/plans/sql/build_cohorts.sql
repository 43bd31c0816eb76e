-- uses: study_cohorts
SELECT
    cohort_definition_id,
    count(subject_id) AS entries,
    count(DISTINCT subject_id) AS subjects,
    coalesce(sum(cohort_end_date - cohort_start_date), 0)::BIGINT AS total_days,
    min(cohort_start_date) AS first_start,
    max(cohort_start_date) AS last_start
FROM (SELECT unnest([1, 2, 3]) AS cohort_definition_id) LEFT JOIN study_cohorts USING (cohort_definition_id)
GROUP BY ALL
