-- uses: triaged_facts
SELECT
    file_path, pos, cdm_table, person_id,
    concept_id, source_concept_id, source_value, type_concept_id, start_date,
    doc ->> '$.criticality' AS value_as_string,
    doc ->> '$.criticality' AS value_source_value
FROM triaged_facts
WHERE resource_type = 'AllergyIntolerance' AND reason IS NULL
