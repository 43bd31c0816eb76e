-- Each mapped event once under its own concept and once under each ancestor.
-- uses: all_events
SELECT *, concept_id AS family_id FROM all_events WHERE concept_id <> 0
UNION SELECT all_events.*, ancestor_concept_id
FROM all_events JOIN concept_ancestor ON descendant_concept_id = nullif(concept_id, 0)
