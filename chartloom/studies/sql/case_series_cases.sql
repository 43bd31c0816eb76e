-- The cases of the emergency visit screen, by counting single days.
-- uses: observed_days, drug_eras
WITH days AS (
    SELECT *, (person_id, day) IN (
        SELECT (person_id, visit_start_date) FROM visit_occurrence WHERE visit_concept_id = 9203
    ) AS is_event
    FROM observed_days
), people AS (
    SELECT person_id, count(*) AS all_days, count(*) FILTER (is_event) AS event_days
    FROM days GROUP BY person_id
)
SELECT
    drug_concept_id AS ingredient_concept_id,
    person_id,
    count(DISTINCT day) AS exposed_days,
    all_days - exposed_days AS unexposed_days,
    event_days,
    count(DISTINCT day) FILTER (is_event) AS exposed_event_days
FROM drug_eras JOIN days USING (person_id) JOIN people USING (person_id)
WHERE day BETWEEN drug_era_start_date AND drug_era_end_date AND event_days > 0
GROUP BY drug_concept_id, person_id, all_days, event_days
HAVING unexposed_days > 0
