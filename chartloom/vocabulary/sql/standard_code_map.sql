-- uses: lookup_concepts
WITH mapped AS (
    SELECT *, if(is_standard, concept_id, (
        SELECT min(concept_id_2) FROM concept_relationship
        WHERE concept_id_1 = lookup_concepts.concept_id AND relationship_id = 'Maps to'
            AND concept_id_2 IN (SELECT concept.concept_id FROM concept WHERE standard_concept = 'S')
    )) AS target
    FROM lookup_concepts
)
SELECT
    mapped.vocabulary_id,
    mapped.concept_code,
    mapped.concept_id AS source_concept_id,
    coalesce(target, 0) AS concept_id,
    (SELECT min(domain_id) FROM concept WHERE concept.concept_id = nullif(target, 0)) AS domain_id,
    if(is_standard, 'standard', if(target IS NULL, 'no_standard_target', 'mapped_to_standard')) AS outcome
FROM mapped
