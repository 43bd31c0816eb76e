-- Every single day on which a person is observed.
-- uses: recorded_periods
SELECT DISTINCT person_id, unnest(generate_series(period_start, period_end, INTERVAL 1 DAY))::DATE AS day
FROM recorded_periods
