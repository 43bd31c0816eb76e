-- The first address of each care site, and the id of its location.
-- uses: delivered_entities
WITH sites AS (
    SELECT
        row_id,
        doc ->> '$.address[0].line[0]' AS address_1,
        doc ->> '$.address[0].city' AS city,
        doc ->> '$.address[0].state' AS state,
        doc ->> '$.address[0].postalCode' AS zip,
        doc ->> '$.address[0].country' AS country_source_value,
        min(row_id) OVER (PARTITION BY address_1, city, state, zip, country_source_value) AS first_site
    FROM delivered_entities
    WHERE destination = 'care_site'
)
SELECT dense_rank() OVER (ORDER BY first_site) AS location_id, * EXCLUDE (first_site)
FROM sites
WHERE concat(address_1, city, state, zip, country_source_value) <> ''
