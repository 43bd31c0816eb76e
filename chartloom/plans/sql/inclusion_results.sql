-- uses: inclusion_masks
SELECT mode_id, rule_mask, count(*) AS person_count
FROM (SELECT unnest(if(is_best, [0, 1], [0])) AS mode_id, rule_mask FROM inclusion_masks)
GROUP BY ALL
