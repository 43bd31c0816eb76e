-- uses: rejected_resources
SELECT *, count(*) OVER () AS total FROM rejected_resources ORDER BY file_path, pos LIMIT 8
