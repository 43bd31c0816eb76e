SELECT
    drug_exposure_id,
    ancestor_concept_id AS ingredient_concept_id,
    person_id,
    drug_exposure_start_date AS start_date,
    coalesce(drug_exposure_end_date, start_date) AS end_date
FROM drug_exposure JOIN concept_ancestor ON descendant_concept_id = nullif(drug_concept_id, 0)
WHERE ancestor_concept_id IN (SELECT concept_id FROM concept
    WHERE (concept_class_id, standard_concept) = ('Ingredient', 'S'))
