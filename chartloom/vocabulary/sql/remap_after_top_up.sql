-- uses: resolve_codes, merged_concepts, merged_relationships
WITH sources AS (
    SELECT vocabulary_id, concept_code AS source_value, concept_id AS source,
        standard_concept = 'S' AS is_standard
    FROM merged_concepts
    QUALIFY row_number() OVER (PARTITION BY vocabulary_id, concept_code
        ORDER BY is_standard IS NOT true, source) = 1
), targets AS (
    SELECT concept_id_1 AS source, min(concept_id) AS target
    FROM merged_relationships JOIN merged_concepts ON concept_id = concept_id_2
    WHERE relationship_id = 'Maps to' AND standard_concept = 'S'
    GROUP BY ALL
)
SELECT
    vocabulary_id,
    source_value,
    source_concept_id AS old_source_concept_id,
    concept_id AS old_concept_id,
    coalesce(source, 0) AS new_source_concept_id,
    if(is_standard, source, coalesce(target, 0)) AS new_concept_id,
    count(*) AS facts
FROM resolve_codes LEFT JOIN sources USING (vocabulary_id, source_value) LEFT JOIN targets USING (source)
WHERE old_source_concept_id <> new_source_concept_id OR old_concept_id <> new_concept_id
GROUP BY ALL
