-- Every fact with its table, its values there and its id, or the reason why it is rejected.
-- uses: resolve_codes, link_facts
WITH homes(resource_type, home, type_concept_id, domains) AS (
    VALUES
        ('Condition', 'Condition', 32817, ['Condition', 'Observation', 'Measurement', 'Procedure', 'Drug']),
        ('Observation', 'Observation', 32817, ['Observation', 'Measurement']),
        ('MedicationRequest', 'Drug', 32838, ['Drug']),
        ('Procedure', 'Procedure', 32817, ['Procedure', 'Observation', 'Measurement']),
        ('Immunization', 'Drug', 32817, ['Drug']),
        ('MedicationAdministration', 'Drug', 32818, ['Drug']),
        ('AllergyIntolerance', 'Observation', 32817, ['Observation']),
        ('Device', 'Device', 32817::BIGINT, ['Device'])
), routed AS (
    SELECT
        event.*,
        person_id,
        visit_occurrence_id,
        vocabulary_id,
        source_concept_id,
        domain_id,
        outcome,
        type_concept_id,
        code.concept_id AS resolved_concept_id,
        coalesce(list_contains(domains, domain_id), false) AS is_accepted,
        is_accepted AND domain_id <> home AS left_home,
        CASE
            WHEN person_id IS NULL THEN 'unknown_patient'
            WHEN fault IS NOT NULL THEN fault
            WHEN resource_type = 'Condition' AND code.concept_id <> 0
                AND NOT is_accepted THEN 'no_target_table'
        END AS reason,
        CASE WHEN reason IS NULL THEN CASE if(is_accepted, domain_id, home)
            WHEN 'Condition' THEN 'condition_occurrence'
            WHEN 'Observation' THEN 'observation'
            WHEN 'Measurement' THEN 'measurement'
            WHEN 'Procedure' THEN 'procedure_occurrence'
            WHEN 'Drug' THEN 'drug_exposure'
            WHEN 'Device' THEN 'device_exposure'
        END END AS cdm_table
    FROM delivered_events AS event
    JOIN resolve_codes AS code USING (file_path, pos, resource_type)
    JOIN link_facts USING (file_path, pos, resource_type)
    JOIN homes USING (resource_type)
)
SELECT
    * EXCLUDE (end_date),
    if(is_accepted, resolved_concept_id, 0) AS concept_id,
    CASE
        WHEN cdm_table = 'drug_exposure' THEN coalesce(end_date, start_date)
        WHEN cdm_table IN ('condition_occurrence', 'procedure_occurrence') THEN end_date
    END AS end_date,
    row_number() OVER (PARTITION BY cdm_table ORDER BY file_path, type_order, pos) AS row_id
FROM routed
