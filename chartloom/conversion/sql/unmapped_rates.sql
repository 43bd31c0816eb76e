-- uses: triaged_facts
WITH fields AS (
    SELECT unnest([
        'person.gender_concept_id', 'person.race_concept_id', 'person.ethnicity_concept_id',
        'condition_occurrence.condition_concept_id', 'measurement.measurement_concept_id',
        'observation.observation_concept_id', 'drug_exposure.drug_concept_id',
        'visit_occurrence.visit_concept_id', 'procedure_occurrence.procedure_concept_id'
    ]) AS field
), concepts(field, concept_id) AS (
    SELECT 'person.gender_concept_id', gender_concept_id FROM load_persons
    UNION ALL SELECT 'person.race_concept_id', race_concept_id FROM load_persons
    UNION ALL SELECT 'person.ethnicity_concept_id', ethnicity_concept_id FROM load_persons
    UNION ALL SELECT 'visit_occurrence.visit_concept_id', visit_concept_id FROM load_visits
    UNION ALL SELECT cdm_table || '.' || split_part(cdm_table, '_', 1) || '_concept_id', concept_id
    FROM triaged_facts
)
SELECT
    field,
    count(*) FILTER (concept_id = 0) AS unmapped,
    count(concept_id) AS total,
    100.0 * unmapped / greatest(total, 1) AS pct
FROM fields LEFT JOIN concepts USING (field)
GROUP BY field
