-- uses: family_events, recorded_periods
WITH people AS (
    SELECT DISTINCT
        person_id,
        person_id IN (SELECT person_id FROM recorded_periods WHERE period_end - period_start >= 365)
            AS is_observed
    FROM person
), sized AS (
    SELECT *, count(*) OVER () AS population, count(*) FILTER (is_observed) OVER () AS observed_population
    FROM people
)
SELECT
    family_id AS concept_id,
    count(DISTINCT person_id) AS cases,
    population,
    cases / population AS prevalence,
    count(DISTINCT person_id) FILTER (is_observed) AS observed_cases,
    observed_population,
    observed_cases / nullif(observed_population, 0) AS observed_prevalence
FROM family_events JOIN sized USING (person_id)
WHERE cdm_table = 'condition_occurrence'
GROUP BY family_id, population, observed_population
