-- uses: study_cohorts
SELECT * FROM study_cohorts WHERE cohort_definition_id = 1
