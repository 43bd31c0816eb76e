-- uses: offered_rows
SELECT
    download_id,
    table_name,
    count(is_added) AS offered,
    count(*) FILTER (is_added) AS added,
    sum(added) OVER (PARTITION BY table_name ORDER BY download_id)::BIGINT + CASE table_name
        WHEN 'concept' THEN (SELECT count(*) FROM concept)
        WHEN 'concept_relationship' THEN (SELECT count(*) FROM concept_relationship)
        WHEN 'concept_ancestor' THEN (SELECT count(*) FROM concept_ancestor)
        ELSE 0
    END AS rows_after
FROM (SELECT DISTINCT download_id, table_name FROM download_lines WHERE accepted)
LEFT JOIN offered_rows USING (download_id, table_name)
GROUP BY download_id, table_name
