WITH roots(codeset_id, root) AS (VALUES (1, 316866), (2, 201826), (3, 974166))
SELECT codeset_id, concept_id, concept_name FROM roots JOIN concept ON concept_id = root
UNION SELECT codeset_id, concept_id, concept_name
FROM roots
JOIN concept_ancestor ON ancestor_concept_id = root
JOIN concept ON concept_id = descendant_concept_id AND invalid_reason IS NULL
