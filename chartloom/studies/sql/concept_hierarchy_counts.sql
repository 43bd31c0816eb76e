-- uses: family_events
SELECT
    family_id AS concept_id,
    count(*) FILTER (family_events.concept_id = family_id) AS records,
    count(DISTINCT person_id) FILTER (family_events.concept_id = family_id) AS persons,
    count(*) AS family_records,
    count(DISTINCT person_id) AS family_persons
FROM family_events
GROUP BY family_id
