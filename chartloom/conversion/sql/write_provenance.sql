-- uses: outcomes
SELECT
    destination AS cdm_table,
    row_id AS cdm_pk,
    string_split(file_path, '/')[-1] AS source_file,
    resource_type AS source_resource,
    coalesce(resource_id, '<no id>') AS source_id
FROM outcomes
WHERE destination NOT IN ('rejected', 'duplicate', 'ignored')
