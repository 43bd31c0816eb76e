-- uses: study_cohorts
SELECT
    cohort_definition_id,
    year(cohort_start_date)::INTEGER AS entry_year,
    count(*) AS persons_at_risk,
    count(*) FILTER (first_date <= cohort_end_date) AS cases,
    sum(if(first_date <= cohort_end_date, first_date, cohort_end_date) - cohort_start_date)::BIGINT
        AS days_at_risk,
    1000 * 365.25 * cases / nullif(days_at_risk, 0) AS rate_per_1000_years
FROM study_cohorts
LEFT JOIN (SELECT DISTINCT person_id, first_date FROM set_events WHERE codeset_id = 2)
    ON person_id = subject_id
WHERE cohort_definition_id <> 2 AND (first_date <= cohort_start_date) IS NOT true
GROUP BY cohort_definition_id, entry_year
