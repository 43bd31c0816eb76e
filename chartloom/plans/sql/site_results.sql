-- What a site releases of the network study.
-- uses: baseline_covariates
SELECT
    cohort_definition_id, kind, concept_id, members,
    if(count(*) < 5, 1, count(*)) AS persons_low,
    if(count(*) < 5, 4, count(*)) AS persons_high
FROM baseline_covariates
JOIN (SELECT cohort_definition_id, count(*) AS members FROM study_cohorts GROUP BY ALL)
    USING (cohort_definition_id)
WHERE members >= 5
GROUP BY cohort_definition_id, kind, concept_id, members
