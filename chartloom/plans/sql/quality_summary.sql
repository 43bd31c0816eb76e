-- uses: quality_dashboard
SELECT 'total' AS section, 'passed' AS name, count(*) AS n FROM quality_dashboard WHERE NOT failed
UNION ALL SELECT 'total', 'failed', count(*) FROM quality_dashboard WHERE failed
UNION ALL SELECT 'total', 'errored', 0
UNION ALL SELECT 'category', category, count(*) FROM quality_dashboard WHERE failed GROUP BY category
UNION ALL SELECT 'check', check_name, count(*) FROM quality_dashboard WHERE failed GROUP BY check_name
