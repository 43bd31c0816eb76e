-- uses: map_observations
SELECT
    cdm_table, row_id, resource_type, file_path, pos, person_id, visit_occurrence_id,
    concept_id, type_concept_id, start_date, end_date, unit_concept_id
FROM triaged_facts
LEFT JOIN (SELECT file_path, pos, unit_concept_id FROM map_observations) USING (file_path, pos)
WHERE reason IS NULL
