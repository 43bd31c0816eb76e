-- uses: set_events
SELECT
    codeset_id AS cohort_definition_id,
    person_id AS subject_id,
    min(start_date) AS cohort_start_date,
    arg_min(op_end_date, start_date) AS cohort_end_date
FROM set_events
WHERE op_end_date IS NOT NULL AND CASE codeset_id WHEN 1 THEN age >= 18
    WHEN 3 THEN start_date = first_date ELSE true END
GROUP BY ALL
