-- uses: all_events
WITH event_tables AS (
    SELECT unnest(['visit_occurrence', 'condition_occurrence', 'drug_exposure', 'measurement']) AS cdm_table
), people AS (
    SELECT DISTINCT person_id FROM person
), sightings AS (
    SELECT cdm_table, person_id FROM all_events UNION SELECT 'observation_period', person_id
    FROM observation_period
), concepts(field, violating, total) AS (
    SELECT cdm_table || '.' || split_part(cdm_table, '_', 1) || '_concept_id',
        count(*) FILTER (concept_id = 0), count(row_id)
    FROM event_tables LEFT JOIN all_events USING (cdm_table) GROUP BY cdm_table
    UNION ALL SELECT 'measurement.unit_concept_id', count(*) FILTER (unit_concept_id = 0), count(*)
    FROM measurement
    UNION ALL SELECT 'person.gender_concept_id', count(*) FILTER (gender_concept_id = 0), count(*) FROM person
    UNION ALL SELECT 'person.race_concept_id', count(*) FILTER (race_concept_id = 0), count(*) FROM person
    UNION ALL SELECT 'person.ethnicity_concept_id', count(*) FILTER (ethnicity_concept_id = 0), count(*)
    FROM person
), counts(check_name, field, violating, total) AS (
    SELECT 'standardConceptRecordCompleteness', * FROM concepts
    UNION ALL SELECT
        'measurePersonCompleteness', cdm_table,
        (SELECT count(*) FROM people) - count(person_id), (SELECT count(*) FROM people)
    FROM (FROM event_tables UNION ALL SELECT 'observation_period')
    LEFT JOIN (FROM sightings SEMI JOIN people USING (person_id)) USING (cdm_table)
    GROUP BY cdm_table
)
SELECT *, 100.0 * violating / greatest(total, 1) AS pct FROM counts
