-- uses: load_persons, load_visits
SELECT
    file_path,
    pos,
    resource_type,
    patient_key,
    (SELECT max(person_id) FROM load_persons WHERE person_source_value = patient_key) AS person_id,
    (SELECT max(visit_occurrence_id) FROM load_visits WHERE source_id = visit_key) AS visit_occurrence_id
FROM delivered_events
WHERE resource_type <> 'Encounter'
