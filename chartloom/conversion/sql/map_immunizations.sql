-- uses: triaged_facts
SELECT
    file_path, pos, cdm_table, person_id, visit_occurrence_id,
    concept_id, source_concept_id, source_value, type_concept_id, start_date, end_date,
    doc ->> '$.lotNumber' AS lot_number
FROM triaged_facts
WHERE resource_type = 'Immunization' AND reason IS NULL
