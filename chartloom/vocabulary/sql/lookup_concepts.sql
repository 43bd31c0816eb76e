SELECT vocabulary_id, concept_code, concept_id, coalesce(standard_concept = 'S', false) AS is_standard,
    domain_id
FROM concept
QUALIFY row_number() OVER (PARTITION BY vocabulary_id, concept_code ORDER BY is_standard DESC, concept_id) = 1
