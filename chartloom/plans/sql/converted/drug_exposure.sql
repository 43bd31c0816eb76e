-- uses: triaged_facts
SELECT
    row_id AS drug_exposure_id, person_id, concept_id AS drug_concept_id,
    start_date AS drug_exposure_start_date, end_date AS drug_exposure_end_date,
    type_concept_id AS drug_type_concept_id, NULL::INTEGER AS days_supply
FROM triaged_facts
WHERE cdm_table = 'drug_exposure'
