-- uses: verify_exported_bundles
WITH escaped AS (
    SELECT *, replace(replace(url_encode(patient_id), '_', '%5F'), '~', '%7E') AS stem
    FROM verify_exported_bundles
)
SELECT
    patient_id,
    resource_type,
    if(length(stem) > 200, sha256(patient_id), stem) || '.json' AS file_name,
    count(*) AS entries,
    count(DISTINCT resource_id) AS distinct_ids
FROM escaped
GROUP BY ALL
