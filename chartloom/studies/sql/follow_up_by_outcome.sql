-- Every member of the matched study with every outcome that they could still get.
-- uses: compared_new_users
WITH outcomes(outcome_concept_id) AS (
    SELECT 201826 UNION SELECT outcome_concept_id FROM negative_controls WHERE drug_concept_id = 974166
), onsets AS (
    SELECT person_id AS subject_id, root AS outcome_concept_id, min(condition_start_date) AS onset
    FROM condition_occurrence JOIN set_members ON concept_id = condition_concept_id
    GROUP BY ALL
)
SELECT
    outcome_concept_id,
    subject_id,
    arm,
    coalesce(onset <= cohort_end_date, false) AS is_case,
    least(onset, cohort_end_date) - cohort_start_date AS days
FROM compared_new_users CROSS JOIN outcomes LEFT JOIN onsets USING (subject_id, outcome_concept_id)
WHERE onset IS NULL OR onset > cohort_start_date
