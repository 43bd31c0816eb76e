-- uses: triaged_facts
SELECT
    file_path, pos, cdm_table, person_id,
    concept_id, source_concept_id, source_value, type_concept_id, start_date,
    doc ->> '$.udiCarrier[0].deviceIdentifier' AS unique_device_id
FROM triaged_facts
WHERE resource_type = 'Device' AND reason IS NULL
