SELECT
    person_id AS subject_id,
    min(condition_start_date) AS index_date,
    (year(index_date) - min(year_of_birth))::INTEGER AS age_at_index
FROM condition_occurrence
JOIN concept_ancestor ON descendant_concept_id = condition_concept_id AND ancestor_concept_id = 316866
JOIN person USING (person_id)
JOIN observation_period USING (person_id)
WHERE year(observation_period_end_date) > year(observation_period_start_date)
GROUP BY person_id
HAVING age_at_index >= 18
