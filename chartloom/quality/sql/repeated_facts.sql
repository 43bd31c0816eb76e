-- uses: source_events
SELECT cdm_table, person_id, concept_id, start_date, row_id AS first_row_id, count(*) OVER alike AS copies
FROM source_events
WINDOW alike AS (PARTITION BY cdm_table, person_id, concept_id, start_date, end_date, source_value, result)
QUALIFY copies > 1 AND row_id = min(row_id) OVER alike
