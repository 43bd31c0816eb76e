-- uses: write_provenance
WITH converted(cdm_table, cdm_pk, person_id, start_date, end_date) AS (
    SELECT 'visit_occurrence', visit_occurrence_id, person_id, visit_start_date, visit_end_date
    FROM load_visits
    UNION ALL SELECT cdm_table, row_id, person_id, start_date, end_date FROM triaged_facts WHERE reason IS NULL
), suspects AS (
    SELECT *, 'end_before_start' AS problem
    FROM converted JOIN load_persons USING (person_id) WHERE end_date < start_date
    UNION ALL SELECT *, 'before_birth_year'
    FROM converted JOIN load_persons USING (person_id) WHERE year(start_date) < year_of_birth
)
SELECT cdm_table, cdm_pk, problem, source_file, source_resource, source_id, person_source_value, start_date
FROM suspects JOIN write_provenance USING (cdm_table, cdm_pk)
