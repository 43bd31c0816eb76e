WITH fields(field, days) AS (
    SELECT 'observation_period.observation_period_start_date', list(observation_period_start_date)
    FROM observation_period
    UNION ALL SELECT 'observation_period.observation_period_end_date', list(observation_period_end_date)
    FROM observation_period
    UNION ALL SELECT 'visit_occurrence.visit_start_date', list(visit_start_date) FROM visit_occurrence
    UNION ALL SELECT 'visit_occurrence.visit_end_date', list(visit_end_date) FROM visit_occurrence
    UNION ALL SELECT 'condition_occurrence.condition_start_date', list(condition_start_date)
    FROM condition_occurrence
    UNION ALL SELECT 'condition_occurrence.condition_end_date', list(condition_end_date)
    FROM condition_occurrence
    UNION ALL SELECT 'drug_exposure.drug_exposure_start_date', list(drug_exposure_start_date)
    FROM drug_exposure
    UNION ALL SELECT 'drug_exposure.drug_exposure_end_date', list(drug_exposure_end_date) FROM drug_exposure
    UNION ALL SELECT 'measurement.measurement_date', list(measurement_date) FROM measurement
)
SELECT
    field,
    count(day) AS total,
    count(*) FILTER (year(day) < 1950) AS below_1950,
    count(*) FILTER (year(day) < 1850) AS below_1850,
    count(*) FILTER (day > DATE '2026-02-02') AS above_ceiling
FROM (SELECT field, unnest(coalesce(days, [NULL])) AS day FROM fields)
GROUP BY field
