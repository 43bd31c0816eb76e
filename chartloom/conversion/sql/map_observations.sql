-- uses: triaged_facts
SELECT
    file_path, pos, cdm_table, person_id, visit_occurrence_id,
    concept_id, source_concept_id, source_value, type_concept_id, start_date,
    (doc ->> '$.valueQuantity.value')::DOUBLE AS value_as_number,
    CASE WHEN value_as_number IS NULL THEN
        coalesce(nullif(doc ->> '$.valueCodeableConcept.coding[0].code', ''), doc ->> '$.valueString')
    END AS value_source_value,
    if(cdm_table = 'observation', value_source_value, NULL) AS value_as_string,
    coalesce((
        SELECT unit.concept_id FROM standard_code_map AS unit
        WHERE unit.vocabulary_id = 'UCUM' AND unit.concept_code = (doc ->> '$.valueQuantity.code')
    ), 0) AS unit_concept_id,
    doc ->> '$.valueQuantity.unit' AS unit_source_value
FROM triaged_facts
WHERE resource_type = 'Observation' AND reason IS NULL
