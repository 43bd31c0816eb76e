-- The form and key of each reference that the conversion follows.
-- uses: delivered
WITH nodes AS (
    SELECT file_path, pos, field, doc -> ('$.' || field) AS node
    FROM (
        SELECT *, unnest([
            'subject', 'patient', 'encounter', 'context', 'serviceProvider', 'participant[0].individual'
        ]) AS field
        FROM delivered
    )
), formed AS (
    SELECT
        *,
        CASE WHEN json_type(node, '$.reference') = 'VARCHAR'
            THEN regexp_replace(node ->> '$.reference', '^\s+|\s+$', '', 'g') ELSE '' END AS text,
        split_part(text, '/_history/', 1) AS cut,
        CASE
            WHEN text = '' THEN 'none'
            WHEN text LIKE '#%' THEN 'contained'
            WHEN regexp_matches(text, '^urn:(uuid|oid):') THEN 'urn'
            WHEN regexp_matches(cut, '^https?://') THEN 'absolute'
            WHEN cut LIKE '%/%' THEN 'relative'
            ELSE 'bare'
        END AS form
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT
    file_path,
    pos,
    field,
    form,
    nullif(CASE
        WHEN form = 'urn' THEN regexp_replace(text, '^urn:(uuid|oid):', '')
        WHEN form = 'absolute' THEN string_split(cut, '/')[4:][-1]
        WHEN form IN ('relative', 'bare') THEN string_split(cut, '/')[-1]
    END, '') AS ref_key,
    coalesce(node ->> '$.reference', '') = '' AND list_count(node ->> '$.identifier.*') > 0 AS is_logical
FROM formed
