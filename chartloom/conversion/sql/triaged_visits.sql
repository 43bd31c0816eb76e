-- Every Encounter with its person, the reason if it is rejected, and its id if it is not.
-- uses: delivered_events, delivered_entities
SELECT *, row_number() OVER (PARTITION BY reason IS NULL ORDER BY file_path, pos) AS row_id
FROM (
    SELECT *, if(person_id IS NULL, 'unknown_patient', fault) AS reason
    FROM (
        SELECT *, (
            SELECT max(row_id) FROM delivered_entities
            WHERE destination = 'person' AND resource_id = patient_key
        ) AS person_id
        FROM delivered_events
        WHERE resource_type = 'Encounter'
    )
)
