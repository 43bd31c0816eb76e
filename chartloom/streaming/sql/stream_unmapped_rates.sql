-- uses: landed_lines, resolve_codes
SELECT
    received_day,
    resource_type,
    coalesce(vocabulary_id, '?') AS vocabulary_id,
    count(*) AS facts,
    count(*) FILTER (concept_id = 0) AS unmapped,
    100.0 * unmapped / facts AS pct
FROM landed_lines JOIN resolve_codes USING (file_path, pos, resource_type)
GROUP BY 1, 2, 3
