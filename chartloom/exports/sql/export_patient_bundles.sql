-- uses: delivered_events, missing_references
WITH patients AS (
    SELECT resource_id AS patient_id, file_path, pos
    FROM delivered
    WHERE resource_type = 'Patient' AND resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY file_path DESC, pos DESC) = 1
), own AS (
    FROM patients
    UNION ALL SELECT patient_key, file_path, pos FROM delivered_events
    SEMI JOIN patients ON patient_id = patient_key
)
SELECT
    patient_id,
    count(DISTINCT (file_path, pos)) - 1 AS n_clinical,
    count(DISTINCT target) FILTER (mentions IS NULL) AS n_shared,
    count(DISTINCT target) FILTER (mentions IS NOT NULL) AS n_missing,
    1 + n_clinical + n_shared AS n_entries
FROM own LEFT JOIN shared_mentions USING (file_path, pos) LEFT JOIN missing_references USING (target)
GROUP BY patient_id
