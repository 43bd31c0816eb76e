-- uses: outcomes
SELECT coalesce(resource_type, '?') AS resource_type, destination, count(*) AS n
FROM outcomes
WHERE reason IS DISTINCT FROM 'malformed'
GROUP BY ALL
