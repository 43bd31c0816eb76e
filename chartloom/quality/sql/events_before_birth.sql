-- uses: all_events
SELECT DISTINCT
    cdm_table,
    row_id,
    person_id,
    start_date AS event_date,
    coalesce(birth_datetime::DATE, make_date(year_of_birth, 6, 1)) AS birth_date,
    birth_datetime IS NULL AS birth_assumed
FROM all_events JOIN person USING (person_id)
WHERE event_date < birth_date
