-- uses: delivered_entities
WITH patients AS (
    SELECT * FROM delivered_entities WHERE destination = 'person'
), extensions AS (
    SELECT row_id, unnest(doc -> '$.extension[*]') AS parent,
        generate_subscripts(doc -> '$.extension[*]', 1) AS n
    FROM patients
), children AS (
    SELECT
        row_id,
        regexp_extract(
            parent ->> '$.url',
            '^http://(profile\.example|hl7\.org/fhir/us/core/StructureDefinition)/us-core-(race|ethnicity)$',
            2
        ) AS trait,
        n,
        generate_subscripts(parent -> '$.extension[*]', 1) AS m,
        unnest(parent -> '$.extension[*]') AS child
    FROM extensions
), wordings AS (
    SELECT
        row_id,
        trait,
        child ->> if((child ->> '$.url') = 'text', '$.valueString', '$.valueCoding.display') AS wording
    FROM children
    WHERE (child ->> '$.url') IN ('text', 'ombCategory')
    QUALIFY row_number() OVER (PARTITION BY row_id, trait ORDER BY n, m) = 1
)
SELECT
    row_id AS person_id,
    resource_id AS person_source_value,
    gender_concept_id,
    gender_source_value,
    string_split(birth, '-')[1]::INTEGER AS year_of_birth,
    string_split(birth, '-')[2]::INTEGER AS month_of_birth,
    string_split(birth, '-')[3]::INTEGER AS day_of_birth,
    CASE WHEN birth = padded THEN birth::TIMESTAMP END AS birth_datetime,
    0::BIGINT AS race_concept_id,
    0::BIGINT AS ethnicity_concept_id,
    (SELECT wording FROM wordings WHERE row_id = patients.row_id AND trait = 'race') AS race_source_value,
    (SELECT wording FROM wordings WHERE row_id = patients.row_id AND trait = 'ethnicity')
        AS ethnicity_source_value
FROM patients
