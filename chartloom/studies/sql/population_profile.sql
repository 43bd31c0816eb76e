-- uses: observed_days
SELECT
    year(day)::INTEGER AS calendar_year,
    gender_concept_id,
    greatest(floor((year(day) - year_of_birth) / 10) * 10, -1)::INTEGER AS age_group,
    count(DISTINCT person_id) AS persons,
    count(*) AS person_days
FROM observed_days JOIN (SELECT DISTINCT * FROM person) USING (person_id)
WHERE year_of_birth IS NOT NULL
GROUP BY ALL
