-- uses: download_lines
SELECT DISTINCT *
FROM (
    SELECT
        download_id,
        concept_id,
        unnest([
            'concept_name', 'domain_id', 'vocabulary_id', 'concept_class_id', 'standard_concept',
            'concept_code',
            'valid_start_date', 'valid_end_date', 'invalid_reason'
        ]) AS column_name,
        unnest([
            concept_name, domain_id, vocabulary_id, concept_class_id, standard_concept, concept_code,
            valid_start_date::VARCHAR, valid_end_date::VARCHAR, invalid_reason
        ]) AS stored_value,
        unnest(
            fields[2:7] || [try_strptime(day, '%Y%m%d')::DATE::VARCHAR FOR day IN fields[8:9]] || fields[10:]
        ) AS offered_value
    FROM download_lines JOIN concept ON concept_id = TRY_CAST(fields[1] AS BIGINT)
    WHERE accepted AND is_sound AND table_name = 'concept'
)
WHERE stored_value IS DISTINCT FROM offered_value
