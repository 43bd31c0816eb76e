WITH described AS (
    SELECT *, row_number() OVER (PARTITION BY person_id) AS copy
    FROM person LEFT JOIN concept ON concept_id = gender_concept_id
)
SELECT unnest([
    ('person_id_unique', 'conformance', count(*) FILTER (copy = 2)),
    ('gender_concept_id_valid', 'conformance', count(*) - count(concept_id)),
    ('gender_concept_in_gender_domain', 'conformance',
        count(*) FILTER (concept_id <> 0 AND domain_id <> 'Gender')),
    ('birth_datetime_matches_birth_date_parts', 'conformance', count(birth_datetime) FILTER (
        [year(birth_datetime), month(birth_datetime), day(birth_datetime)]
        <> [ifnull(year_of_birth, year(birth_datetime)), ifnull(month_of_birth, -1), ifnull(day_of_birth, -1)]
    )),
    ('year_of_birth_present', 'completeness', count(*) - count(year_of_birth)),
    ('year_of_birth_plausible', 'plausibility', count(*) FILTER (year_of_birth NOT BETWEEN 1906 AND 2026)),
    ('month_of_birth_plausible', 'plausibility', count(*) FILTER (month_of_birth NOT BETWEEN 1 AND 12)),
    ('day_of_birth_plausible', 'plausibility', count(*) FILTER (day_of_birth NOT BETWEEN 1 AND 31))
]::STRUCT(check_name VARCHAR, category VARCHAR, violations BIGINT)[], recursive := true)
FROM described
