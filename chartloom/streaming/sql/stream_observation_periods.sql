-- uses: derive_observation_periods
WITH arrivals AS (
    SELECT person_id, loaded_at FROM visit_occurrence
    UNION ALL SELECT person_id, loaded_at FROM condition_occurrence
    UNION ALL SELECT person_id, loaded_at FROM drug_exposure
    UNION ALL SELECT person_id, loaded_at FROM measurement
)
SELECT
    person_id,
    observation_period_start_date AS period_start,
    observation_period_end_date AS period_end,
    count(*) AS events,
    max(loaded_at) AS last_loaded_at
FROM derive_observation_periods JOIN arrivals USING (person_id)
GROUP BY ALL
