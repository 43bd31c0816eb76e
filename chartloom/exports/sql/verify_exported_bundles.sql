-- uses: delivered_events, shared_mentions
WITH patients AS (
    SELECT resource_id AS patient_id, file_path, pos
    FROM delivered
    WHERE resource_type = 'Patient' AND resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY file_path DESC, pos DESC) = 1
), own AS (
    FROM patients
    UNION ALL SELECT patient_key, file_path, pos FROM delivered_events
    SEMI JOIN patients ON patient_id = patient_key
), first_copies AS (
    SELECT resource_type || '/' || resource_id AS target, file_path, pos
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY file_path, pos) = 1
), entries AS (
    FROM (
        FROM own
        UNION SELECT patient_id, first_copies.file_path, first_copies.pos
        FROM own JOIN shared_mentions USING (file_path, pos) JOIN first_copies USING (target)
    ) JOIN delivered USING (file_path, pos)
), pointers AS (
    SELECT
        file_path,
        pos,
        regexp_replace(node.atom ->> '$', '^\s+|\s+$', '', 'g') AS text,
        nullif(CASE
            WHEN text LIKE '#%' THEN ''
            WHEN regexp_matches(text, '^urn:(uuid|oid):') THEN regexp_replace(text, '^urn:(uuid|oid):', '')
            ELSE string_split(
                regexp_replace(split_part(text, '/_history/', 1), '^https?://[^/]*', ''), '/')[-1]
        END, '') AS ref_key
    FROM delivered, json_tree(doc) AS node
    WHERE node.key = 'reference' AND node.type = 'VARCHAR'
), held AS (
    SELECT DISTINCT patient_id, resource_id AS ref_key, true AS is_held FROM entries
)
SELECT
    patient_id, resource_type, resource_id,
    'https://ehr.example/r4/' || resource_type || '/' || resource_id AS full_url,
    count(pointers.ref_key) AS n_references,
    count(pointers.ref_key) FILTER (is_held IS NULL) AS n_unresolved
FROM entries LEFT JOIN pointers USING (file_path, pos) LEFT JOIN held USING (patient_id, ref_key)
GROUP BY patient_id, resource_type, resource_id, file_path, pos
