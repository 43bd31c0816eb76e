-- uses: download_lines
SELECT
    download_id,
    table_name,
    count(*) FILTER (is_sound) AS n_rows,
    sum(if(is_sound, len(fields) - list_count(fields), 0))::BIGINT AS null_fields,
    count(*) FILTER (NOT is_sound) AS n_malformed,
    accepted
FROM download_lines
GROUP BY ALL
