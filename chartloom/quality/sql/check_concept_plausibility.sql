-- uses: family_events
WITH named AS (
    SELECT concept_id, list(gender_concept_id) FILTER (gender_concept_id NOT NULL) AS genders,
        list(unit_concept_id) FILTER (unit_concept_id NOT NULL) AS units
    FROM plausibility_rules GROUP BY ALL
), bounds(check_name, concept_id, unit_concept_id, direction, bound) AS (
    SELECT 'plausibleValueLow', concept_id, unit_concept_id, -1, min(value_low)
    FROM plausibility_rules WHERE unit_concept_id NOT NULL AND NOT isnan(value_low) GROUP BY ALL
    UNION ALL SELECT 'plausibleValueHigh', concept_id, unit_concept_id, 1, max(value_high)
    FROM plausibility_rules WHERE unit_concept_id NOT NULL AND NOT isnan(value_high) GROUP BY ALL
), gendered AS (
    SELECT family_id AS concept_id, gender_concept_id AS gender
    FROM family_events JOIN (SELECT DISTINCT person_id, gender_concept_id FROM person) USING (person_id)
    WHERE gender <> 0
), results AS (
    SELECT measurement_concept_id AS concept_id, unit_concept_id, value_as_number AS value FROM measurement
), counts(check_name, concept_id, unit_concept_id, violating, total) AS (
    SELECT 'plausibleGender', concept_id, 0, count(*) FILTER (gender NOT IN genders), count(gender)
    FROM named LEFT JOIN gendered USING (concept_id) WHERE genders NOT NULL GROUP BY concept_id
    UNION ALL SELECT 'plausibleUnitConceptIds', concept_id, 0,
        count(*) FILTER (unit_concept_id NOT IN units), count(unit_concept_id)
    FROM named LEFT JOIN (FROM results WHERE unit_concept_id <> 0) USING (concept_id)
    WHERE units NOT NULL GROUP BY concept_id
    UNION ALL SELECT check_name, concept_id, unit_concept_id,
        count(*) FILTER (direction * value > direction * bound), count(value)
    FROM bounds LEFT JOIN (FROM results WHERE NOT isnan(value)) USING (concept_id, unit_concept_id)
    GROUP BY ALL
)
SELECT *, if(total = 0, 0, 100 * violating / total) AS pct, 100 * violating > total AS failed FROM counts
