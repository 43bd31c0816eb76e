-- uses: study_cohorts
WITH followed AS (
    SELECT
        cohort_definition_id,
        coalesce(first_date <= cohort_end_date, false) AS is_case,
        (if(is_case, first_date, cohort_end_date) - cohort_start_date)::INTEGER AS days
    FROM study_cohorts
    LEFT JOIN (SELECT DISTINCT person_id, first_date FROM set_events WHERE codeset_id = 2)
        ON person_id = subject_id
    WHERE cohort_definition_id <> 2 AND (first_date <= cohort_start_date) IS NOT true
), steps AS (
    SELECT
        cohort_definition_id,
        step.days,
        count(*) AS at_risk,
        count(*) FILTER (followed.days = step.days AND is_case) AS cases,
        count(*) FILTER (followed.days = step.days AND NOT is_case) AS censored
    FROM (SELECT DISTINCT cohort_definition_id, days FROM followed) AS step
    JOIN followed USING (cohort_definition_id)
    WHERE followed.days >= step.days
    GROUP BY ALL
)
SELECT *, product(1 - cases / at_risk) OVER (PARTITION BY cohort_definition_id ORDER BY days) AS survival
FROM steps
