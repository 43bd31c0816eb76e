-- uses: study_cohorts
WITH pairs(cohort_a, cohort_b) AS (VALUES (1, 2), (1, 3), (2, 3))
SELECT
    cohort_a,
    cohort_b,
    count(a.subject_id) - count(b.subject_id) AS only_a,
    (SELECT count(*) FROM study_cohorts WHERE cohort_definition_id = cohort_b) - count(b.subject_id)
        AS only_b,
    count(b.subject_id) AS in_both,
    count(*) FILTER (a.cohort_start_date < b.cohort_start_date) AS a_first,
    count(*) FILTER (a.cohort_start_date = b.cohort_start_date) AS same_day,
    count(*) FILTER (a.cohort_start_date > b.cohort_start_date) AS b_first,
    count(*) FILTER (a.cohort_start_date <= b.cohort_end_date AND b.cohort_start_date <= a.cohort_end_date)
        AS concurrent
FROM pairs
LEFT JOIN study_cohorts AS a ON a.cohort_definition_id = cohort_a
LEFT JOIN study_cohorts AS b ON b.cohort_definition_id = cohort_b AND b.subject_id = a.subject_id
GROUP BY cohort_a, cohort_b
