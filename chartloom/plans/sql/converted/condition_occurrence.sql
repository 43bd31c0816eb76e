-- uses: triaged_facts
SELECT
    row_id AS condition_occurrence_id, person_id, concept_id AS condition_concept_id, visit_occurrence_id,
    start_date AS condition_start_date, end_date AS condition_end_date,
    type_concept_id AS condition_type_concept_id
FROM triaged_facts
WHERE cdm_table = 'condition_occurrence'
