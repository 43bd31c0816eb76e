-- uses: delivered_entities
SELECT
    row_id AS provider_id,
    resource_id AS provider_source_value,
    nullif(array_to_string([
        word
        FOR word IN [doc ->> '$.name[0].prefix[0]'] || (doc ->> '$.name[0].given[*]')
            || [doc ->> '$.name[0].family']
        IF word <> ''
    ], ' '), '') AS provider_name,
    [
        identifier ->> '$.value'
        FOR identifier IN json_extract(doc, '$.identifier[*]')
        IF (identifier ->> '$.system') IN ('http://hl7.org/fhir/sid/us-npi', 'http://sid.example/us-npi')
    ][1] AS npi,
    gender_concept_id,
    gender_source_value
FROM delivered_entities
WHERE destination = 'provider'
