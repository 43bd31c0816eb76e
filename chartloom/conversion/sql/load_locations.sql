-- uses: site_addresses
SELECT DISTINCT
    * EXCLUDE (row_id),
    coalesce(
        nullif(concat_ws(' ', nullif(address_1, ''), nullif(city, ''), nullif(state, ''), nullif(zip, '')),
            ''),
        '<no address>'
    ) AS location_source_value
FROM site_addresses
