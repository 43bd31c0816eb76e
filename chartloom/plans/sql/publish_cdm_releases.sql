-- uses: early_lines, early_files, merged_concepts, merged_relationships
-- before is loaded_places with: early_lines as export_lines, early_files as json_files
-- after is loaded_places with: merged_concepts as concept, merged_relationships as concept_relationship
SELECT
    file_path,
    pos,
    coalesce(before.resource_type, after.resource_type) AS resource_type,
    CASE
        WHEN before.row_id IS NULL THEN 'added'
        WHEN after.row_id IS NULL THEN 'removed'
        WHEN before.destination <> after.destination THEN 'moved'
        WHEN before.concept_id <> after.concept_id THEN 'remapped'
        WHEN before.row_id <> after.row_id THEN 'renumbered'
        ELSE 'kept'
    END AS change,
    before.destination AS old_table, before.row_id AS old_id, before.concept_id AS old_concept_id,
    after.destination AS new_table, after.row_id AS new_id, after.concept_id AS new_concept_id
FROM before FULL JOIN after USING (file_path, pos)
