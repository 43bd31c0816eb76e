-- uses: all_events
SELECT
    cdm_table, concept_id, domain_id IS NOT NULL AS in_vocabulary, concept_name, domain_id, standard_concept,
    count(*) AS records, count(DISTINCT person_id) AS persons
FROM all_events LEFT JOIN concept USING (concept_id)
GROUP BY ALL
