SELECT
    descendant_concept_id AS concept_id, ancestor_concept_id, concept_name AS ancestor_name,
    min_levels_of_separation AS levels
FROM concept_ancestor JOIN concept ON concept.concept_id = ancestor_concept_id
WHERE descendant_concept_id IN (SELECT nullif(condition_concept_id, 0) FROM condition_occurrence)
