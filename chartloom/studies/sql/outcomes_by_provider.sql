WITH stays AS (FROM visit_occurrence WHERE visit_concept_id = 9201 AND visit_start_date <= visit_end_date)
SELECT
    coalesce(care_site_id, 0) AS care_site_id,
    coalesce(provider_id, 0) AS provider_id,
    count(*) AS stays,
    count(DISTINCT person_id) AS persons,
    count(*) FILTER (is_readmitted) AS readmitted,
    avg(is_readmitted::INTEGER) AS readmission_rate,
    avg(visit_end_date - visit_start_date) AS mean_stay_days
FROM (
    SELECT *, EXISTS (
        FROM stays AS later
        WHERE later.person_id = stays.person_id
            AND later.visit_start_date - stays.visit_end_date BETWEEN 1 AND 30
    ) AS is_readmitted
    FROM stays
)
GROUP BY 1, 2
