-- uses: person, condition_occurrence, drug_exposure, measurement, observation_period
-- uses: site_results
FROM site_results
