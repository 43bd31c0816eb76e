-- uses: all_eras
WITH courses AS (FROM all_eras WHERE kind = 'drug' AND first_day <= last_day)
SELECT
    ending.concept_id AS from_concept_id,
    starting.concept_id AS to_concept_id,
    count(*) AS switches,
    count(DISTINCT person_id) AS persons,
    avg(starting.first_day - ending.last_day) AS mean_gap_days
FROM courses AS ending JOIN courses AS starting USING (person_id)
WHERE ending.concept_id <> starting.concept_id AND starting.first_day - ending.last_day BETWEEN 1 AND 30
GROUP BY ALL
