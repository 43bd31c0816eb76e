-- uses: landed_lines
SELECT
    received_day,
    if(doc IS NULL, '!malformed', coalesce(resource_type, '?')) AS resource_type,
    count(*) AS n_lines,
    count(*) - count(resource_id) AS without_id,
    max(received_at) AS last_received_at
FROM landed_lines
GROUP BY ALL
