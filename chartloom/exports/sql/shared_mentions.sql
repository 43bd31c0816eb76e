-- Every pointer to a shared resource, found by walking each resource's whole JSON tree.
-- uses: delivered
WITH pointers AS (
    SELECT file_path, pos, string_split(split_part(node.atom ->> '$', '/_history/', 1), '/') AS segments
    FROM delivered, json_tree(doc) AS node
    WHERE node.key = 'reference' AND node.type = 'VARCHAR' AND (node.atom ->> '$') LIKE '%/%'
)
SELECT
    file_path,
    pos,
    array_to_string(if(segments[1] LIKE 'http%', segments[-2:], segments), '/') AS target,
    split_part(target, '/', 1) AS target_type
FROM pointers
WHERE target_type IN ('Practitioner', 'Organization', 'Location', 'Medication')
