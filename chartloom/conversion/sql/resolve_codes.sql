-- uses: delivered_events, standard_code_map
WITH facts AS (
    SELECT
        file_path,
        pos,
        resource_type,
        code_system,
        source_value,
        CASE
            WHEN uri IN (
                'http://snomed.info/sct', 'http://snomed.info/sct/32506021000036107',
                'http://snomed.example/sct', 'http://snomed.example/sct/edition'
            ) THEN 'SNOMED'
            WHEN uri IN ('http://loinc.org', 'http://loinc.example') THEN 'LOINC'
            WHEN uri IN ('http://www.nlm.nih.gov/research/umls/rxnorm', 'http://rxnorm.example') THEN 'RxNorm'
            WHEN uri IN ('http://hl7.org/fhir/sid/icd-10', 'http://sid.example/icd-10') THEN 'ICD10'
            WHEN uri IN ('http://hl7.org/fhir/sid/icd-10-cm', 'http://sid.example/icd-10-cm') THEN 'ICD10CM'
            WHEN uri IN ('http://unitsofmeasure.org', 'http://units.example') THEN 'UCUM'
            WHEN uri IN ('http://hl7.org/fhir/sid/cvx', 'http://sid.example/cvx') THEN 'CVX'
        END AS vocabulary_id
    FROM (SELECT *, rtrim(code_system, '/') AS uri FROM delivered_events WHERE resource_type <> 'Encounter')
)
SELECT
    facts.*,
    coalesce(source_concept_id, 0) AS source_concept_id,
    coalesce(concept_id, 0) AS concept_id,
    domain_id,
    coalesce(outcome, if(facts.vocabulary_id IS NULL, 'unknown_code_system', 'code_not_found')) AS outcome
FROM facts
LEFT JOIN standard_code_map AS codes ON codes.vocabulary_id = facts.vocabulary_id
    AND concept_code = source_value
