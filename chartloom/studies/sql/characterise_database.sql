-- uses: all_events
WITH given(analysis, cdm_table, concept_id, stratum, value) AS (
    SELECT 'monthly_records', cdm_table, concept_id, strftime(start_date, '%Y%m')::BIGINT AS month, count(*)
    FROM all_events GROUP BY cdm_table, concept_id, month, person_id
    UNION ALL SELECT 'age_at_first', cdm_table, concept_id, gender_concept_id, year(min(start_date)) - year_of_birth
    FROM all_events JOIN person USING (person_id)
    GROUP BY cdm_table, concept_id, person_id, gender_concept_id, year_of_birth
    UNION ALL SELECT 'duration_days', cdm_table, concept_id, 0, end_date - start_date FROM all_events
    UNION ALL SELECT 'concepts_per_person', cdm_table, 0, 0, count(DISTINCT concept_id)
    FROM all_events GROUP BY cdm_table, person_id
), lined_up AS (
    SELECT analysis, cdm_table, concept_id, stratum, count(*) AS n, sum(value)::BIGINT AS total,
        list(value ORDER BY value) AS rising
    FROM given WHERE value IS NOT NULL GROUP BY ALL
)
SELECT
    * EXCLUDE (rising),
    rising[1] AS min_value,
    rising[(10 * n + 99) // 100] AS p10,
    rising[(25 * n + 99) // 100] AS p25,
    rising[(50 * n + 99) // 100] AS p50,
    rising[(75 * n + 99) // 100] AS p75,
    rising[(90 * n + 99) // 100] AS p90,
    rising[n] AS max_value
FROM lined_up
