-- uses: reconcile_manifests
SELECT
    manifest_path,
    sum(coalesce(expected, 0))::BIGINT AS lines_expected,
    sum(coalesce(received, 0))::BIGINT AS lines_received,
    count(*) FILTER (verdict NOT IN ('ok', 'no_count')) AS problems,
    problems = 0 AS complete
FROM reconcile_manifests
GROUP BY manifest_path
