-- uses: all_events
WITH coded AS (
    SELECT cdm_table, domain_id, standard_concept IS DISTINCT FROM 'S' AS is_nonstandard
    FROM all_events JOIN concept USING (concept_id)
    WHERE concept_id <> 0 AND cdm_table <> 'visit_occurrence'
), types(concept_id) AS (
    SELECT type_concept_id FROM all_events UNION ALL SELECT period_type_concept_id FROM observation_period
), counts(check_name, violations) AS (
    SELECT 'condition_concept_is_standard', count(*) FROM coded
    WHERE cdm_table = 'condition_occurrence' AND is_nonstandard
    UNION ALL SELECT 'all_event_concepts_are_standard', count(*) FROM coded WHERE is_nonstandard
    UNION ALL SELECT 'condition_concept_in_condition_domain', count(*)
    FROM coded WHERE cdm_table = 'condition_occurrence' AND domain_id <> 'Condition'
    UNION ALL SELECT 'measurement_concept_in_measurement_domain', count(*)
    FROM coded WHERE cdm_table = 'measurement' AND domain_id <> 'Measurement'
    UNION ALL SELECT 'drug_concept_in_drug_domain', count(*)
    FROM coded WHERE cdm_table = 'drug_exposure' AND domain_id <> 'Drug'
    UNION ALL SELECT 'all_type_concepts_are_standard', count(*)
    FROM types JOIN concept USING (concept_id) WHERE standard_concept IS DISTINCT FROM 'S'
)
SELECT check_name, 'conformance' AS category, violations FROM counts
