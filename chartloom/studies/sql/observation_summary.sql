-- uses: recorded_periods
WITH spans AS (SELECT person_id, period_end - period_start AS span FROM recorded_periods WHERE span >= 0)
SELECT
    count(*) AS periods,
    (SELECT count(*) FROM recorded_periods) - count(*) AS reversed_periods,
    count(DISTINCT person_id) AS persons,
    avg(span) / 365.25 AS mean_years,
    min(span)::INTEGER AS shortest_days,
    persons - count(DISTINCT person_id) FILTER (span >= 365) AS persons_under_year
FROM spans
