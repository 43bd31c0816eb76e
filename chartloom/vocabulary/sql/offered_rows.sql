-- The rows of accepted downloads, and whether a top-up adds each.
-- uses: download_lines
WITH offered AS (
    SELECT download_id, table_name, fields,
        if(list_count(fields[:key_width]) = key_width, fields[:key_width], NULL) AS key
    FROM download_lines
    WHERE accepted AND is_sound
), held(download_id, table_name, key) AS (
    SELECT download_id, table_name, key FROM offered
    UNION ALL SELECT -1, 'concept', [concept_id::VARCHAR] FROM concept
    UNION ALL SELECT -1, 'concept_relationship',
        [concept_id_1::VARCHAR, concept_id_2::VARCHAR, relationship_id]
    FROM concept_relationship
    UNION ALL SELECT -1, 'concept_ancestor', [ancestor_concept_id::VARCHAR, descendant_concept_id::VARCHAR]
    FROM concept_ancestor
)
SELECT *, NOT EXISTS (
    FROM held
    WHERE held.table_name = offered.table_name AND held.key = offered.key
        AND held.download_id < offered.download_id
) AS is_added
FROM offered
