WITH pages AS (
    SELECT *, CASE
        WHEN (TRY_CAST(body AS JSON) ->> '$.resourceType') = 'Bundle' THEN TRY_CAST(body AS JSON) END AS page
    FROM json_files
    WHERE kind = 'search_page' AND search_patient IS NOT NULL AND search_type IS NOT NULL
)
SELECT
    search_patient,
    search_type,
    count(*) AS pages,
    count(*) - count(page) AS bad_pages,
    coalesce(sum(json_array_length(page, '$.entry')), 0)::BIGINT AS received,
    (first(page ->> '$.total' ORDER BY file_path) FILTER (page_no = 1))::BIGINT AS expected,
    received = expected AS complete
FROM pages
GROUP BY search_patient, search_type
