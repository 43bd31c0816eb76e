-- uses: source_events
SELECT cdm_table, visit_occurrence_id, visit.person_id AS visit_person_id, fact.person_id, count(*) AS facts
FROM source_events AS fact JOIN visit_occurrence AS visit USING (visit_occurrence_id)
WHERE fact.person_id <> visit.person_id
GROUP BY ALL
