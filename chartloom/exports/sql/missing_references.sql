-- uses: shared_mentions
SELECT target, target_type, count(*) AS mentions, count(DISTINCT (file_path, pos)) AS resources
FROM shared_mentions ANTI JOIN delivered ON target = resource_type || '/' || resource_id
GROUP BY ALL
