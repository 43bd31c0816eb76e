-- uses: link_facts
WITH loaded(cdm_table, person_id, concept_id, source_value) AS (
    SELECT 'person', person_id, 0, gender_source_value FROM load_persons
    UNION ALL SELECT 'visit_occurrence', person_id, visit_concept_id, visit_source_value FROM load_visits
    UNION ALL SELECT
        CASE
            WHEN resource_type = 'Condition' THEN 'condition_occurrence'
            WHEN resource_type IN ('Observation', 'AllergyIntolerance') THEN 'observation'
            WHEN resource_type = 'Procedure' THEN 'procedure_occurrence'
            WHEN resource_type = 'Device' THEN 'device_exposure'
            ELSE 'drug_exposure'
        END,
        person_id, 0, source_value
    FROM delivered_events JOIN link_facts USING (file_path, pos, resource_type)
    WHERE person_id IS NOT NULL AND fault IS NULL
), written AS (
    FROM loaded
    UNION ALL SELECT DISTINCT 'observation_period', person_id, NULL, NULL
    FROM loaded WHERE cdm_table NOT IN ('person', 'procedure_occurrence', 'device_exposure')
)
SELECT
    cdm_table,
    count(person_id) AS n_rows,
    count(*) FILTER (concept_id = 0) AS unmapped,
    count(DISTINCT source_value) AS source_values
FROM (
    SELECT unnest([
        'person', 'visit_occurrence', 'condition_occurrence', 'measurement', 'observation', 'drug_exposure',
        'procedure_occurrence', 'device_exposure', 'observation_period', 'drug_era', 'condition_era'
    ]) AS cdm_table
) LEFT JOIN written USING (cdm_table)
GROUP BY cdm_table
