SELECT person_id, observation_period_start_date AS period_start, observation_period_end_date AS period_end
FROM observation_period
