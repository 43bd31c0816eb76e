-- The concept set of every root.
SELECT concept_id AS root, concept_id FROM concept
UNION SELECT ancestor_concept_id, concept_id
FROM concept_ancestor JOIN concept ON concept_id = descendant_concept_id AND invalid_reason IS NULL
