-- uses: delivered
SELECT file_path, pos, resource_type, resource_id, doc IS NULL AS malformed
FROM delivered
