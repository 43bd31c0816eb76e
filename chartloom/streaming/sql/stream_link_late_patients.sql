-- uses: landed_lines, delivered_events, delivered_entities
WITH arrivals AS (
    SELECT landed_lines.resource_id AS patient_key, min(received_at) AS arrived_at
    FROM landed_lines JOIN delivered_entities USING (file_path, pos)
    WHERE destination = 'person'
    GROUP BY ALL
)
SELECT
    file_path,
    line_no,
    patient_key,
    CASE WHEN arrived_at > received_at THEN 'waited'
        WHEN arrived_at IS NULL THEN 'orphan' ELSE 'on_time' END AS state,
    CASE state WHEN 'waited' THEN arrived_at WHEN 'on_time' THEN received_at END AS released_at
FROM landed_lines JOIN delivered_events USING (file_path, pos, resource_type)
LEFT JOIN arrivals USING (patient_key)
WHERE resource_type <> 'Encounter'
