-- uses: set_events
WITH tested AS (
    SELECT
        person_id,
        row_number() OVER (PARTITION BY person_id ORDER BY start_date, row_id) AS event_id,
        start_date,
        op_end_date,
        [
            coalesce(age >= 18, false),
            NOT EXISTS (
                FROM set_events AS other
                WHERE other.codeset_id = 2 AND other.person_id = entry.person_id
                    AND other.start_date <= entry.start_date
            ),
            EXISTS (
                FROM measurement
                WHERE person_id = entry.person_id AND entry.start_date - measurement_date BETWEEN 0 AND 180
            )
        ]::INTEGER[] AS met
    FROM set_events AS entry
    WHERE codeset_id = 1 AND op_end_date IS NOT NULL
)
SELECT
    * EXCLUDE (met),
    (met[1] + 2 * met[2] + 4 * met[3])::BIGINT AS rule_mask,
    row_number() OVER (PARTITION BY person_id
        ORDER BY list_sum(met) DESC, list_position(met, 1), event_id) = 1 AS is_best
FROM tested
