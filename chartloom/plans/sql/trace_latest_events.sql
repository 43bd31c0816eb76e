-- uses: write_provenance
WITH converted(cdm_table, cdm_pk, start_date) AS (
    SELECT 'visit_occurrence', visit_occurrence_id, visit_start_date FROM load_visits
    UNION ALL SELECT cdm_table, row_id, start_date FROM triaged_facts WHERE reason IS NULL
)
FROM converted JOIN write_provenance USING (cdm_table, cdm_pk)
ORDER BY start_date DESC, cdm_table, cdm_pk
LIMIT 10
