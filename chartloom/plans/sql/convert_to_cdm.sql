-- uses: condition_occurrence, drug_exposure, observation_period
-- uses: drug_eras, condition_eras, load_locations, write_provenance, mapped_types
SELECT 'seen' AS section, resource_type AS name, count(pos) AS n
FROM mapped_types LEFT JOIN delivered USING (resource_type) GROUP BY resource_type
UNION ALL SELECT 'written', cdm_table, count(cdm_pk)
FROM (
    SELECT unnest([
        'person', 'care_site', 'provider', 'visit_occurrence', 'condition_occurrence', 'measurement',
        'observation', 'drug_exposure', 'procedure_occurrence', 'device_exposure'
    ]) AS cdm_table
) LEFT JOIN write_provenance USING (cdm_table) GROUP BY cdm_table
UNION ALL SELECT 'written', 'location', count(*) FROM load_locations
UNION ALL SELECT 'written', 'observation_period', count(*) FROM observation_period
UNION ALL SELECT 'written', 'drug_era', count(*) FROM drug_eras
UNION ALL SELECT 'written', 'condition_era', count(*) FROM condition_eras
UNION ALL SELECT 'written', 'etl_provenance', count(*) FROM write_provenance
UNION ALL SELECT 'total', 'rejected', count(reason) FROM outcomes
UNION ALL SELECT 'total', 'ingredient_pairs', count(*) FROM ingredient_rollup
UNION ALL SELECT 'total', 'files', count(*)
FROM (SELECT file_path FROM export_lines UNION SELECT file_path FROM json_files WHERE kind = 'source')
