-- uses: all_eras
WITH drugs AS (FROM all_eras WHERE kind = 'drug'), conditions AS (FROM all_eras WHERE kind = 'condition')
SELECT 'drug_era_end_after_start' AS check_name, 'plausibility' AS category, count(*) AS violations
FROM drugs WHERE last_day < first_day
UNION ALL SELECT 'condition_era_end_after_start', 'plausibility', count(*) FROM conditions
WHERE last_day < first_day
UNION ALL SELECT 'drug_era_concept_is_ingredient', 'conformance', count(*)
FROM drugs JOIN concept USING (concept_id) WHERE concept_class_id <> 'Ingredient'
UNION ALL SELECT 'eras_do_not_overlap', 'conformance', count(*)
FROM drugs JOIN drugs AS other USING (person_id, concept_id)
WHERE drugs.era_id < other.era_id AND drugs.first_day <= other.last_day AND other.first_day <= drugs.last_day
UNION ALL SELECT 'era_person_fk', 'conformance', count(*)
FROM (FROM drugs UNION ALL FROM conditions) ANTI JOIN person USING (person_id)
