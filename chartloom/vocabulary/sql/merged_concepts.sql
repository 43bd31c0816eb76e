-- uses: offered_rows
SELECT concept_id, vocabulary_id, standard_concept, concept_code, invalid_reason, domain_id FROM concept
UNION ALL SELECT TRY_CAST(fields[1] AS BIGINT), fields[4], fields[6], fields[7], fields[10], fields[3]
FROM offered_rows
WHERE table_name = 'concept' AND is_added AND key IS NOT NULL
