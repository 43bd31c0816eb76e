-- uses: person, visit_occurrence, condition_occurrence, drug_exposure, measurement, observation_period
-- uses: check_persons, check_references, check_concepts, check_dates, check_eras, write_provenance
WITH others AS (
    SELECT
        cdm_table, person_id, start_date, end_date, type_concept_id,
        concept.domain_id, concept.concept_id IS NOT NULL
            AND standard_concept IS DISTINCT FROM 'S' AS is_nonstandard
    FROM triaged_facts AS fact LEFT JOIN concept ON concept.concept_id = nullif(fact.concept_id, 0)
    WHERE cdm_table IN ('observation', 'procedure_occurrence')
), counts AS (
    FROM check_persons UNION ALL FROM check_references UNION ALL FROM check_concepts
    UNION ALL FROM check_dates UNION ALL FROM check_eras
    UNION ALL SELECT 'all_event_concepts_are_standard', 'conformance', count(*)
    FROM others WHERE cdm_table = 'observation' AND is_nonstandard
    UNION ALL SELECT 'all_type_concepts_are_standard', 'conformance', count(*)
    FROM others JOIN concept ON concept_id = type_concept_id WHERE standard_concept IS DISTINCT FROM 'S'
    UNION ALL SELECT 'observation_concept_in_observation_domain', 'conformance', count(*)
    FROM others WHERE cdm_table = 'observation' AND domain_id <> 'Observation'
    UNION ALL SELECT 'procedure_concept_in_procedure_domain', 'conformance', count(*)
    FROM others WHERE cdm_table = 'procedure_occurrence' AND domain_id <> 'Procedure'
    UNION ALL SELECT 'procedure_person_fk', 'conformance', count(*)
    FROM others ANTI JOIN person USING (person_id) WHERE cdm_table = 'procedure_occurrence'
    UNION ALL SELECT 'procedure_end_not_before_start', 'plausibility', count(*) FROM others
    WHERE end_date < start_date
    UNION ALL SELECT 'every_person_has_provenance', 'completeness', count(*)
    FROM person ANTI JOIN write_provenance ON cdm_table = 'person' AND cdm_pk = person_id
)
SELECT check_name, category, sum(violations)::BIGINT AS violations, sum(violations) = 0 AS passed
FROM counts
GROUP BY check_name, category
