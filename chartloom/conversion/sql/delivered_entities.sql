-- Patients, organizations and practitioners, each with its destination and its id there.
-- uses: delivered
WITH triaged AS (
    SELECT
        *,
        nullif(doc ->> '$.birthDate', '') AS birth,
        birth || CASE length(birth) WHEN 4 THEN '-01-01' WHEN 7 THEN '-01' ELSE '' END AS padded,
        CASE
            WHEN resource_id IS NULL THEN 'no_id'
            WHEN resource_type <> 'Patient' THEN NULL
            WHEN birth IS NULL THEN 'no_date'
            WHEN TRY_CAST(padded AS DATE)::VARCHAR IS DISTINCT FROM padded THEN 'invalid_date'
        END AS reason,
        CASE
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN resource_type = 'Patient' THEN 'person'
            WHEN row_number() OVER (PARTITION BY resource_type, resource_id ORDER BY file_path, pos) > 1
                THEN 'duplicate'
            WHEN resource_type = 'Organization' THEN 'care_site'
            ELSE 'provider'
        END AS destination,
        doc ->> '$.gender' AS gender_source_value
    FROM delivered
    WHERE resource_type IN ('Patient', 'Organization', 'Practitioner')
)
SELECT
    triaged.*,
    row_number() OVER (PARTITION BY destination ORDER BY file_path, pos) AS row_id,
    coalesce(concept_id, 0) AS gender_concept_id
FROM triaged
LEFT JOIN concept ON concept_id = CASE lower(gender_source_value) WHEN 'male' THEN 8507
    WHEN 'female' THEN 8532 END
