SELECT
    ancestor_concept_id, concept_id, concept_name, invalid_reason, min_levels_of_separation AS levels,
    (SELECT count(*) FROM drug_exposure WHERE drug_concept_id = descendant_concept_id) AS exposures
FROM concept_ancestor JOIN concept ON concept_id = descendant_concept_id
WHERE ancestor_concept_id IN (SELECT concept_id FROM concept WHERE concept_class_id = 'Ingredient')
