-- uses: all_eras
SELECT
    era_id AS drug_era_id, person_id, concept_id AS drug_concept_id,
    first_day AS drug_era_start_date, last_day AS drug_era_end_date, events AS drug_exposure_count, gap_days
FROM all_eras
WHERE kind = 'drug'
