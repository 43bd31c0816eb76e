WITH manifests AS (
    SELECT
        file_path AS manifest_path,
        regexp_replace(file_path, '[^/]*$', '') AS folder,
        CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
    FROM json_files
    WHERE kind = 'manifest'
), landed AS (
    SELECT
        regexp_replace(file_path, '[^/]*$', '') AS folder,
        regexp_extract(file_path, '[^/]*$') AS file_name,
        count(*) FILTER (regexp_matches(line_text, '\S')) AS received
    FROM export_lines
    GROUP BY ALL
), listed AS (
    SELECT manifest_path, folder, regexp_extract(entry ->> '$.url', '[^/]*$') AS file_name,
        (entry ->> '$.count')::BIGINT AS expected
    FROM (SELECT *, unnest(doc -> '$.output[*]') AS entry FROM manifests)
)
SELECT
    manifest_path, file_name, expected, received,
    if(received IS NULL, 'missing',
        if(expected IS NULL, 'no_count', if(expected = received, 'ok', 'mismatch'))) AS verdict
FROM listed LEFT JOIN landed USING (folder, file_name)
UNION ALL SELECT manifest_path, file_name, NULL, received, 'unlisted'
FROM (FROM manifests JOIN landed USING (folder) WHERE doc IS NOT NULL)
ANTI JOIN listed USING (manifest_path, file_name)
UNION ALL SELECT manifest_path, regexp_extract(unnest(doc -> '$.error[*]') ->> '$.url', '[^/]*$'), NULL, NULL,
    'error_file'
FROM manifests
UNION ALL SELECT manifest_path, NULL, NULL, NULL, if(doc IS NULL, 'unreadable', 'empty')
FROM manifests ANTI JOIN listed USING (manifest_path)
