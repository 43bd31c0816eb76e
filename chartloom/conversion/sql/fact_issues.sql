-- uses: triaged_facts
WITH loaded AS (
    SELECT * FROM triaged_facts WHERE reason IS NULL
), raised(issue, detail) AS (
    SELECT outcome, CASE outcome
        WHEN 'unknown_code_system' THEN concat(code_system)
        WHEN 'code_not_found' THEN concat(vocabulary_id, ':', source_value)
        WHEN 'no_standard_target' THEN concat(source_concept_id)
        ELSE concat(source_concept_id, ':', resolved_concept_id)
    END
    FROM loaded WHERE outcome <> 'standard'
    UNION ALL SELECT 'domain_refused', concat(resolved_concept_id, ':', domain_id)
    FROM loaded WHERE resolved_concept_id <> 0 AND NOT is_accepted
    UNION ALL SELECT 'rerouted', cdm_table FROM loaded WHERE left_home AND resource_type <> 'Observation'
    UNION ALL SELECT 'drug_duration_unknown', '' FROM loaded WHERE resource_type = 'MedicationRequest'
    UNION ALL SELECT 'device_date_is_manufacture', '' FROM loaded WHERE resource_type = 'Device'
    UNION ALL SELECT 'onset_from_recorded_date', ''
    FROM loaded WHERE resource_type = 'Condition' AND coalesce(doc ->> '$.onsetDateTime', '') = ''
)
SELECT issue, detail, count(*) AS n FROM raised GROUP BY ALL
