-- What becomes of everything delivered.
-- uses: triaged_facts
WITH triaged AS (
    SELECT file_path, pos, destination, reason, row_id FROM delivered_entities
    UNION ALL SELECT file_path, pos, 'visit_occurrence', reason, row_id FROM triaged_visits
    UNION ALL SELECT file_path, pos, cdm_table, reason, row_id FROM triaged_facts
    UNION ALL SELECT file_path, pos, NULL, 'malformed', NULL FROM delivered WHERE doc IS NULL
)
SELECT
    file_path, pos, resource_type, resource_id, reason, row_id,
    if(reason IS NULL, coalesce(destination, 'ignored'), 'rejected') AS destination
FROM delivered LEFT JOIN triaged USING (file_path, pos)
