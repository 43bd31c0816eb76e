-- uses: all_events
SELECT
    row_number() OVER (ORDER BY person_id) AS observation_period_id,
    person_id,
    min(day) AS observation_period_start_date,
    max(day) AS observation_period_end_date,
    32882::BIGINT AS period_type_concept_id
FROM (SELECT person_id, unnest([start_date, end_date]) AS day FROM all_events)
GROUP BY person_id
