-- uses: all_eras
SELECT
    era_id AS condition_era_id, person_id, concept_id AS condition_concept_id,
    first_day AS condition_era_start_date, last_day AS condition_era_end_date,
    events AS condition_occurrence_count
FROM all_eras
WHERE kind = 'condition'
