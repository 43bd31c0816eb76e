-- uses: delivered
WITH RECURSIVE nodes(file_path, pos, resource_type, path, node) AS (
    SELECT file_path, pos, coalesce(resource_type, '?'), NULL::VARCHAR, doc FROM delivered WHERE doc NOT NULL
    UNION ALL
    SELECT file_path, pos, resource_type, child.path, child.node
    FROM (
        SELECT file_path, pos, resource_type, unnest(CASE json_type(node)
            WHEN 'ARRAY' THEN list_transform(
                json_extract(node, '$[*]'), lambda element: {path: path || '[]', node: element})
            WHEN 'OBJECT' THEN list_transform(
                list_zip(json_keys(node), json_extract(node, '$.*')),
                lambda member: {path: concat_ws('.', path, member[1]), node: member[2]})
        END) AS child
        FROM nodes
    )
    WHERE json_type(child.node) <> 'NULL'
), typed AS (
    SELECT *,
        CASE json_type(node) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind,
        if(kind = 'string', node ->> '$', NULL) AS text,
        count(*) OVER (PARTITION BY resource_type, path, text) AS repeats,
        count(*) FILTER (path IS NULL) OVER (PARTITION BY resource_type) AS total
    FROM nodes
)
SELECT
    resource_type, path, kind AS json_type,
    count(*) AS occurrences,
    count(DISTINCT (file_path, pos)) AS resources,
    resources / any_value(total) AS share,
    nullif(count(DISTINCT text), 0) AS distinct_values,
    first(text ORDER BY repeats DESC, text) AS top_value
FROM typed
WHERE path IS NOT NULL
GROUP BY resource_type, path, kind
