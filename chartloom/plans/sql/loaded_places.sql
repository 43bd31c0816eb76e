-- Where each loaded resource was delivered, and what it became.
-- uses: outcomes
SELECT outcomes.file_path, outcomes.pos, outcomes.resource_type, destination, outcomes.row_id, concept_id
FROM outcomes LEFT JOIN triaged_facts USING (file_path, pos)
WHERE destination NOT IN ('rejected', 'duplicate', 'ignored')
