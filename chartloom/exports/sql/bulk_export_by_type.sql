-- uses: update_instants, mapped_types
SELECT
    resource_type,
    count(*) FILTER (last_updated > TIMESTAMPTZ '2020-01-01 00:00:00+00') AS exported,
    count(last_updated) - exported AS unchanged,
    count(pos) - count(last_updated) AS undated
FROM mapped_types LEFT JOIN update_instants USING (resource_type)
GROUP BY resource_type
