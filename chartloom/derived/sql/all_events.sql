-- The four core event tables under common column names.
SELECT
    'visit_occurrence' AS cdm_table, visit_occurrence_id AS row_id, person_id, visit_concept_id AS concept_id,
    visit_start_date AS start_date, visit_end_date AS end_date, visit_type_concept_id AS type_concept_id
FROM visit_occurrence
UNION ALL SELECT
    'condition_occurrence', condition_occurrence_id, person_id, condition_concept_id,
    condition_start_date, condition_end_date, condition_type_concept_id
FROM condition_occurrence
UNION ALL SELECT
    'drug_exposure', drug_exposure_id, person_id, drug_concept_id,
    drug_exposure_start_date, drug_exposure_end_date, drug_type_concept_id
FROM drug_exposure
UNION ALL SELECT
    'measurement', measurement_id, person_id, measurement_concept_id,
    measurement_date, NULL, measurement_type_concept_id
FROM measurement
