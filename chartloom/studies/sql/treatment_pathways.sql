-- uses: study_cohorts, drug_eras
WITH starts AS (
    SELECT cohort_definition_id, subject_id, drug_concept_id, min(drug_era_start_date) AS day
    FROM study_cohorts LEFT JOIN drug_eras ON person_id = subject_id
        AND drug_era_start_date BETWEEN cohort_start_date AND least(cohort_end_date, drug_era_end_date)
    GROUP BY ALL
), steps AS (
    SELECT cohort_definition_id, subject_id, day,
        string_agg(drug_concept_id, '+' ORDER BY drug_concept_id) AS step
    FROM starts GROUP BY ALL
), members AS (
    SELECT cohort_definition_id, coalesce(string_agg(step, '>' ORDER BY day), '') AS pathway,
        count(step)::INTEGER AS n_steps
    FROM steps GROUP BY cohort_definition_id, subject_id
)
SELECT *, persons / sum(persons) OVER (PARTITION BY cohort_definition_id) AS share
FROM (SELECT *, count(*) AS persons FROM members GROUP BY ALL)
