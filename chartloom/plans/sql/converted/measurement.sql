-- uses: triaged_facts
SELECT
    row_id AS measurement_id, person_id, concept_id AS measurement_concept_id, visit_occurrence_id,
    start_date AS measurement_date, type_concept_id AS measurement_type_concept_id,
    TRY_CAST(doc ->> '$.valueQuantity.value' AS DOUBLE) AS value_as_number
FROM triaged_facts
WHERE cdm_table = 'measurement'
