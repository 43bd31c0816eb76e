-- A breadth-first walk, which meets each pair first on its shortest path.
-- uses: merged_relationships
WITH RECURSIVE edges AS (
    SELECT DISTINCT concept_id_1 AS child, concept_id_2 AS parent
    FROM merged_relationships
    WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
), walk(ancestor, descendant, hops) USING KEY (ancestor, descendant) AS (
    SELECT parent, child, 1 FROM edges
    UNION ALL SELECT DISTINCT parent, walk.descendant, walk.hops + 1
    FROM walk JOIN edges ON child = walk.ancestor
    WHERE NOT EXISTS (FROM recurring.walk AS seen
        WHERE seen.ancestor = parent AND seen.descendant = walk.descendant)
), shipped(ancestor, descendant) AS (
    SELECT ancestor_concept_id, descendant_concept_id FROM concept_ancestor
    UNION SELECT TRY_CAST(fields[1] AS BIGINT), TRY_CAST(fields[2] AS BIGINT)
    FROM offered_rows WHERE table_name = 'concept_ancestor'
)
SELECT ancestor AS ancestor_concept_id, descendant AS descendant_concept_id, hops AS min_levels_of_separation
FROM walk ANTI JOIN shipped USING (ancestor, descendant)
WHERE ancestor <> descendant
