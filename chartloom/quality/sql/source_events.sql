-- The core events with their source value, visit and, for measurements, result.
-- uses: all_events
WITH details(cdm_table, row_id, source_value, visit_occurrence_id, result) AS (
    SELECT
        'measurement', measurement_id, measurement_source_value, visit_occurrence_id,
        {'number': value_as_number, 'unit': unit_concept_id, 'words': value_source_value}
    FROM measurement
    UNION ALL SELECT 'visit_occurrence', visit_occurrence_id, visit_source_value, NULL, NULL
    FROM visit_occurrence
    UNION ALL SELECT 'condition_occurrence', condition_occurrence_id, condition_source_value,
        visit_occurrence_id, NULL
    FROM condition_occurrence
    UNION ALL SELECT 'drug_exposure', drug_exposure_id, drug_source_value, visit_occurrence_id, NULL
    FROM drug_exposure
)
SELECT * FROM all_events JOIN details USING (cdm_table, row_id)
