-- uses: inclusion_results
SELECT
    mode_id,
    rule_sequence,
    sum(if((rule_mask >> rule_sequence) & 1 = 1, results.person_count, 0))::BIGINT AS person_count,
    sum(if(xor(rule_mask, 7) = 1 << rule_sequence, results.person_count, 0))::BIGINT AS gain_count,
    sum(coalesce(results.person_count, 0))::BIGINT AS base_count,
    sum(if(rule_mask = 7, results.person_count, 0))::BIGINT AS final_count
FROM (VALUES (0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2)) AS lines(mode_id, rule_sequence)
LEFT JOIN inclusion_results AS results USING (mode_id)
GROUP BY ALL
