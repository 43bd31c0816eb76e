-- uses: merged_concepts, merged_relationships
WITH RECURSIVE standard AS (
    SELECT concept_id FROM merged_concepts WHERE standard_concept = 'S'
), retired AS (
    SELECT concept_id FROM merged_concepts WHERE invalid_reason IS NOT NULL EXCEPT FROM standard
), walk(concept_id, reached, hops) USING KEY (concept_id, reached) AS (
    SELECT concept_id, concept_id, 0 FROM retired
    UNION ALL SELECT DISTINCT walk.concept_id, concept_id_2, walk.hops + 1
    FROM walk JOIN merged_relationships ON concept_id_1 = walk.reached
    WHERE relationship_id = 'Concept replaced by' AND invalid_reason IS NULL AND NOT EXISTS (
        FROM recurring.walk AS seen WHERE seen.concept_id = walk.concept_id AND seen.reached = concept_id_2
    )
), nearest AS (
    FROM walk WHERE reached IN (FROM standard)
    QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY hops, reached) = 1
)
SELECT concept_id, coalesce(reached, 0) AS successor_concept_id, hops FROM retired
LEFT JOIN nearest USING (concept_id)
