-- uses: triaged_facts
SELECT
    row_number() OVER (ORDER BY person_id) AS observation_period_id,
    person_id,
    min(day) AS observation_period_start_date,
    max(day) AS observation_period_end_date,
    32882 AS period_type_concept_id
FROM (
    SELECT person_id, unnest([visit_start_date, visit_end_date]) AS day FROM load_visits
    UNION ALL SELECT person_id, unnest([start_date, end_date])
    FROM triaged_facts WHERE cdm_table NOT IN ('procedure_occurrence', 'device_exposure')
)
GROUP BY person_id
