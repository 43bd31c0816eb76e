-- uses: entity_issues, fact_issues
SELECT * FROM entity_issues
UNION ALL SELECT * FROM fact_issues
ORDER BY n DESC, issue, detail
LIMIT 10
