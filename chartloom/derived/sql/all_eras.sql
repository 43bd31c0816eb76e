-- Eras by comparing all pairs: a row opens an era unless an earlier row ends within 30 days of its start,
-- and belongs to the last era opened.
-- uses: ingredient_rollup
WITH spans AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY start_date, end_date) AS place
    FROM (
        SELECT 'drug' AS kind, person_id, ingredient_concept_id AS concept_id, start_date, end_date
        FROM ingredient_rollup
        UNION ALL SELECT 'forward drug', person_id, ingredient_concept_id, start_date, end_date
        FROM ingredient_rollup WHERE start_date <= end_date
        UNION ALL SELECT
            'condition', person_id, condition_concept_id,
            condition_start_date, ifnull(condition_end_date, condition_start_date)
        FROM condition_occurrence WHERE condition_concept_id <> 0
    )
), openers AS (
    SELECT kind, person_id, concept_id, place AS opened_at
    FROM spans
    WHERE NOT EXISTS (
        FROM spans AS earlier
        WHERE earlier.kind = spans.kind AND earlier.person_id = spans.person_id
            AND earlier.concept_id = spans.concept_id
            AND earlier.place < spans.place AND spans.start_date - earlier.end_date <= 30
    )
), members AS (
    SELECT spans.*, max(opened_at) AS era
    FROM spans JOIN openers USING (kind, person_id, concept_id)
    WHERE opened_at <= place
    GROUP BY ALL
)
SELECT
    kind,
    person_id,
    concept_id,
    min(start_date) AS first_day,
    max(end_date) AS last_day,
    count(*) AS events,
    greatest(last_day - first_day + 1 - sum(end_date - start_date + 1), 0)::BIGINT AS gap_days,
    row_number() OVER (PARTITION BY kind ORDER BY person_id, concept_id, first_day, last_day) AS era_id
FROM members
GROUP BY kind, person_id, concept_id, era
