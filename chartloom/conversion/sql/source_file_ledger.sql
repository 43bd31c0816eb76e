-- uses: outcomes
SELECT
    file_path,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(pos) - malformed AS resources,
    count(*) FILTER (reason IS NULL AND destination NOT IN ('duplicate', 'ignored')) AS loaded,
    count(reason) - malformed AS rejected,
    count(*) FILTER (destination = 'duplicate') AS duplicates,
    count(*) FILTER (destination = 'ignored') AS ignored
FROM (SELECT file_path FROM export_lines UNION SELECT file_path FROM json_files WHERE kind = 'source')
LEFT JOIN outcomes USING (file_path)
GROUP BY file_path
