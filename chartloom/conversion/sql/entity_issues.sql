-- uses: load_persons, load_providers, load_visits
WITH raised(issue, detail) AS (
    SELECT
        CASE
            WHEN gender_source_value IS NULL THEN 'gender_absent'
            WHEN lower(gender_source_value) IN ('male', 'female') THEN 'gender_not_in_vocabulary'
            ELSE 'gender_unmapped'
        END,
        gender_source_value
    FROM load_persons WHERE gender_concept_id = 0
    UNION ALL SELECT if(month_of_birth IS NULL, 'birth_year_only', 'birth_day_missing'), NULL
    FROM load_persons WHERE day_of_birth IS NULL
    UNION ALL SELECT 'race_absent', NULL FROM load_persons WHERE race_source_value IS NULL
    UNION ALL SELECT 'ethnicity_absent', NULL FROM load_persons WHERE ethnicity_source_value IS NULL
    UNION ALL SELECT 'provider_gender_unmapped', gender_source_value
    FROM load_providers WHERE gender_concept_id = 0 AND gender_source_value <> ''
    UNION ALL SELECT 'visit_end_defaulted', NULL FROM triaged_visits WHERE reason IS NULL AND end_text IS NULL
    UNION ALL SELECT 'visit_class_unmapped', visit_source_value FROM load_visits WHERE visit_concept_id = 0
)
SELECT issue, coalesce(detail, '') AS detail, count(*) AS n FROM raised GROUP BY ALL
