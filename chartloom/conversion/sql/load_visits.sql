-- uses: triaged_visits
WITH targets AS (
    SELECT links.file_path, links.pos, destination, row_id
    FROM links JOIN delivered_entities ON resource_id = ref_key
    WHERE (field, destination) IN (('participant[0].individual', 'provider'),
        ('serviceProvider', 'care_site'))
)
SELECT
    visit.row_id AS visit_occurrence_id,
    resource_id AS source_id,
    person_id,
    CASE
        WHEN (doc ->> '$.class.code') IN ('IMP', 'ACUTE', 'NONAC') THEN 9201
        WHEN (doc ->> '$.class.code') IN ('AMB', 'OBSENC', 'VR', 'HH') THEN 9202
        WHEN (doc ->> '$.class.code') = 'EMER' THEN 9203
        ELSE 0
    END::BIGINT AS visit_concept_id,
    start_date AS visit_start_date,
    coalesce(end_date, start_date) AS visit_end_date,
    32817::BIGINT AS visit_type_concept_id,
    staff.row_id AS provider_id,
    site.row_id AS care_site_id,
    doc ->> '$.class.code' AS visit_source_value
FROM triaged_visits AS visit
LEFT JOIN (FROM targets WHERE destination = 'provider') AS staff USING (file_path, pos)
LEFT JOIN (FROM targets WHERE destination = 'care_site') AS site USING (file_path, pos)
WHERE reason IS NULL
