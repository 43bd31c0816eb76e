-- The members of the matched study, before they are scored.
-- uses: set_members, recorded_periods
WITH firsts AS (
    SELECT person_id, if(root = 974166, 'target', 'comparator') AS arm, min(drug_exposure_start_date) AS entry
    FROM drug_exposure JOIN set_members ON concept_id = drug_concept_id AND root IN (974166, 2285333)
    GROUP BY ALL
)
SELECT
    person_id AS subject_id,
    arm,
    entry AS cohort_start_date,
    min(period_end) AS cohort_end_date,
    (year(entry) - min(year_of_birth))::INTEGER AS age,
    min(gender_concept_id) = 8532 AS female,
    (
        SELECT count(*) FROM visit_occurrence AS visits
        WHERE visits.person_id = firsts.person_id AND entry - visit_start_date BETWEEN 1 AND 365
    ) AS prior_visits
FROM firsts JOIN recorded_periods USING (person_id) JOIN person USING (person_id)
WHERE entry BETWEEN period_start + 365 AND period_end AND year_of_birth IS NOT NULL AND NOT EXISTS (
    FROM firsts AS other WHERE other.person_id = firsts.person_id AND other.arm <> firsts.arm
        AND other.entry <= firsts.entry
)
GROUP BY firsts.person_id, arm, entry
