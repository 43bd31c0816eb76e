-- Every delivered text in load order, with its JSON if it is an object.
WITH files AS (
    SELECT file_path, body,
        coalesce((TRY_CAST(body AS JSON) ->> '$.resourceType') = 'Bundle', false) AS is_bundle
    FROM json_files
    WHERE kind = 'source'
), entries AS (
    SELECT file_path, generate_subscripts(entry, 1) AS pos, unnest(entry) ->> '$.resource' AS text
    FROM (SELECT file_path, TRY_CAST(body AS JSON) -> '$.entry[*]' AS entry FROM files WHERE is_bundle)
), texts AS (
    SELECT file_path, line_no AS pos, line_text AS text FROM export_lines
    WHERE regexp_matches(line_text, '\S')
    UNION ALL SELECT file_path, 1, body FROM files WHERE NOT is_bundle
    UNION ALL SELECT file_path, pos, text FROM entries WHERE text IS NOT NULL
)
SELECT
    file_path,
    pos,
    doc,
    nullif(doc ->> '$.resourceType', '') AS resource_type,
    nullif(doc ->> '$.id', '') AS resource_id
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT' THEN TRY_CAST(text AS JSON) END AS doc
    FROM texts
)
