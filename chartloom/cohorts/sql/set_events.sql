-- The events in each study concept set, with the earliest end of a period that has them after a year.
-- uses: concept_sets, recorded_periods
WITH matching(codeset_id, row_id, person_id, start_date, own_end) AS (
    SELECT codeset_id, condition_occurrence_id, person_id, condition_start_date, condition_end_date
    FROM condition_occurrence JOIN concept_sets ON concept_id = condition_concept_id AND codeset_id < 3
    UNION ALL SELECT
        codeset_id, drug_exposure_id, person_id, drug_exposure_start_date,
        ifnull(drug_exposure_end_date, drug_exposure_start_date + days_supply)
    FROM drug_exposure JOIN concept_sets ON concept_id = drug_concept_id AND codeset_id = 3
)
SELECT
    *,
    (
        SELECT min(period_end) FROM recorded_periods
        WHERE person_id = matching.person_id AND start_date BETWEEN period_start + 365 AND period_end
    ) AS op_end_date,
    year(start_date) - (SELECT min(year_of_birth) FROM person WHERE person_id = matching.person_id) AS age,
    min(start_date) OVER (PARTITION BY codeset_id, person_id) AS first_date
FROM matching
