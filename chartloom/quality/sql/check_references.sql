SELECT 'condition_person_fk' AS check_name, 'conformance' AS category, count(*) AS violations
FROM condition_occurrence ANTI JOIN person USING (person_id)
UNION ALL SELECT 'measurement_person_fk', 'conformance', count(*) FROM measurement
ANTI JOIN person USING (person_id)
UNION ALL SELECT 'drug_person_fk', 'conformance', count(*) FROM drug_exposure
ANTI JOIN person USING (person_id)
UNION ALL SELECT 'visit_fk_resolves', 'conformance', count(visit_occurrence_id)
FROM measurement ANTI JOIN visit_occurrence USING (visit_occurrence_id)
UNION ALL SELECT 'visit_fk_resolves_conditions', 'conformance', count(visit_occurrence_id)
FROM condition_occurrence ANTI JOIN visit_occurrence USING (visit_occurrence_id)
UNION ALL SELECT 'every_person_has_observation_period', 'completeness', count(*)
FROM person ANTI JOIN observation_period USING (person_id)
