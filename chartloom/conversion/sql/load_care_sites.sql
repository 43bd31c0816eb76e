-- uses: site_addresses
SELECT
    row_id AS care_site_id,
    resource_id AS care_site_source_value,
    doc ->> '$.name' AS care_site_name,
    0::BIGINT AS place_of_service_concept_id,
    doc ->> '$.type[0].coding[0].code' AS place_of_service_source_value,
    location_id
FROM delivered_entities LEFT JOIN site_addresses USING (row_id)
WHERE destination = 'care_site'
