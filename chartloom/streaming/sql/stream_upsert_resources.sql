-- uses: landed_lines
SELECT
    resource_type, resource_id, file_path, line_no, last_updated, doc ->> '$.meta.versionId' AS version_id,
    count(*) OVER versions AS deliveries
FROM landed_lines
WHERE resource_type IS NOT NULL AND resource_id IS NOT NULL
WINDOW versions AS (PARTITION BY resource_type, resource_id)
QUALIFY row_number() OVER (
    versions ORDER BY last_updated DESC NULLS LAST, received_at DESC, file_path DESC, line_no DESC
) = 1
