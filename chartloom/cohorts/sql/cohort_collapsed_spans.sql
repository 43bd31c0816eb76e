-- uses: set_events
WITH spans AS (
    SELECT
        codeset_id, unnest([0, 30]) AS pad_days, person_id, row_id, start_date,
        if(own_end < start_date, op_end_date, least(ifnull(own_end, start_date + 1), op_end_date)) AS end_date
    FROM set_events
    WHERE op_end_date IS NOT NULL
), openings AS (
    SELECT DISTINCT codeset_id, pad_days, person_id, start_date AS opened_on
    FROM spans
    WHERE NOT EXISTS (
        FROM spans AS earlier
        WHERE earlier.codeset_id = spans.codeset_id AND earlier.person_id = spans.person_id
            AND earlier.start_date < spans.start_date
                AND spans.start_date <= earlier.end_date + spans.pad_days
    )
), members AS (
    SELECT spans.*, max(opened_on) AS cohort_start_date
    FROM spans JOIN openings USING (codeset_id, pad_days, person_id)
    WHERE opened_on <= start_date
    GROUP BY ALL
)
SELECT codeset_id, pad_days, person_id AS subject_id, cohort_start_date, max(end_date) AS cohort_end_date,
    count(*) AS events
FROM members
GROUP BY ALL
