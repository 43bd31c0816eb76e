-- uses: triaged_facts
SELECT
    file_path, pos, cdm_table, person_id, visit_occurrence_id,
    concept_id, source_concept_id, source_value, type_concept_id, start_date, end_date,
    if((doc ->> '$.status') = 'stopped', 'stopped', NULL) AS stop_reason
FROM triaged_facts
WHERE resource_type = 'MedicationRequest' AND reason IS NULL
