-- uses: all_eras
SELECT
    concept_id AS ingredient_concept_id,
    concept_name AS ingredient_name,
    sum(events)::BIGINT AS exposures,
    count(*) AS eras,
    count(DISTINCT person_id) AS persons,
    avg(last_day - first_day) AS mean_era_days,
    max(last_day - first_day)::INTEGER AS longest_era_days
FROM all_eras JOIN concept USING (concept_id)
WHERE kind = 'drug'
GROUP BY ALL
