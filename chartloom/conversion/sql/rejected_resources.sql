-- uses: outcomes
SELECT file_path, pos, resource_type, coalesce(resource_id, '?') AS source_id, reason
FROM outcomes
WHERE destination = 'rejected'
