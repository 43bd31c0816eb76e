-- uses: triaged_facts
SELECT
    file_path, pos, cdm_table, person_id,
    concept_id, source_concept_id, source_value, type_concept_id, start_date, end_date,
    if(cdm_table = 'condition_occurrence', doc ->> '$.clinicalStatus.coding[0].code', NULL)
        AS status_source_value
FROM triaged_facts
WHERE resource_type = 'Condition' AND reason IS NULL
