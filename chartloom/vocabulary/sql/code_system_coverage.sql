-- uses: resolve_codes
SELECT
    coalesce(rtrim(code_system, '/'), '') AS code_system,
    vocabulary_id,
    (SELECT count(*) FROM concept WHERE concept.vocabulary_id = resolve_codes.vocabulary_id)
        AS concepts_loaded,
    count(*) AS facts,
    count(*) FILTER (concept_id <> 0) AS mapped_facts,
    count(DISTINCT source_value) AS distinct_codes,
    count(DISTINCT source_value) FILTER (outcome NOT IN ('unknown_code_system', 'code_not_found'))
        AS codes_found
FROM resolve_codes
GROUP BY 1, 2
