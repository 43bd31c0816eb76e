-- uses: delivered
SELECT
    type AS resource_type,
    count(*) AS resources,
    count(DISTINCT file_path) AS files,
    count(*) - count(resource_id) AS without_id,
    count(DISTINCT resource_id) AS distinct_ids,
    count(DISTINCT resource_id) FILTER (copies > 1) AS repeated_ids,
    row_number() OVER (ORDER BY count(*) DESC, type)::INTEGER AS place
FROM (
    SELECT *, coalesce(resource_type, '?') AS type, count(*) OVER (PARTITION BY type, resource_id) AS copies
    FROM delivered
    WHERE doc IS NOT NULL
)
GROUP BY type
