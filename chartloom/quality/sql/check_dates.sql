-- uses: recorded_periods
WITH counts(check_name, violations) AS (
    SELECT 'condition_end_after_start', count(*) FILTER (condition_end_date < condition_start_date)
    FROM condition_occurrence
    UNION ALL SELECT 'observation_period_end_after_start', count(*) FILTER (period_end < period_start)
    FROM recorded_periods
    UNION ALL SELECT 'visit_end_after_start', count(*) FILTER (visit_end_date < visit_start_date)
    FROM visit_occurrence
    UNION ALL SELECT 'drug_end_not_before_start',
        count(*) FILTER (drug_exposure_end_date < drug_exposure_start_date)
    FROM drug_exposure
    UNION ALL SELECT 'condition_start_after_birth',
        count(*) FILTER (year(condition_start_date) < year_of_birth)
    FROM condition_occurrence JOIN person USING (person_id)
    UNION ALL SELECT
        'events_within_observation_period',
        count(*) FILTER (condition_start_date NOT BETWEEN period_start AND period_end)
    FROM condition_occurrence JOIN recorded_periods USING (person_id)
)
SELECT check_name, 'plausibility' AS category, violations FROM counts
