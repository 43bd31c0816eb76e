-- uses: source_events
SELECT
    cdm_table,
    source_value,
    count(*) AS records,
    count(DISTINCT person_id) AS persons,
    min(start_date) AS first_seen,
    max(start_date) AS last_seen
FROM source_events
WHERE concept_id = 0
GROUP BY ALL
