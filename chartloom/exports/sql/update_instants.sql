-- Everything delivered, with the instant of its last update if it names one.
-- uses: delivered
SELECT *, TRY_CAST(
    regexp_extract(doc ->> '$.meta.lastUpdated', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$')
    AS TIMESTAMPTZ
) AS last_updated
FROM delivered
