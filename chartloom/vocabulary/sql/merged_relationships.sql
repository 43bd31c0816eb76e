-- uses: offered_rows
SELECT concept_id_1, concept_id_2, relationship_id, invalid_reason FROM concept_relationship
UNION ALL SELECT TRY_CAST(fields[1] AS BIGINT), TRY_CAST(fields[2] AS BIGINT), fields[3], fields[6]
FROM offered_rows
WHERE table_name = 'concept_relationship' AND is_added AND key IS NOT NULL
