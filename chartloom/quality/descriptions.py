"""Human-readable descriptions of the built-in checks, for use when fixing violating rows."""

CHECK_DESCRIPTIONS = {
    "person_id_unique": "A person id stands in only one row of person.",
    "gender_concept_id_valid": "A person's gender concept, even concept 0, exists in the vocabulary.",
    "gender_concept_in_gender_domain": "A person's mapped gender is a concept of the Gender domain.",
    "birth_datetime_matches_birth_date_parts": "A time of birth agrees with its year, month and day.",
    "year_of_birth_present": "Every person has a year of birth.",
    "year_of_birth_plausible": "Nobody is born after this year or more than 120 years before it.",
    "month_of_birth_plausible": "A month of birth lies from 1 to 12.",
    "day_of_birth_plausible": "A day of birth lies from 1 to 31.",
    "condition_person_fk": "A diagnosis belongs to someone who is in person.",
    "measurement_person_fk": "A measurement belongs to someone who is in person.",
    "drug_person_fk": "A drug exposure belongs to someone who is in person.",
    "visit_fk_resolves": "If a measurement names a visit, that visit exists.",
    "visit_fk_resolves_conditions": "If a diagnosis names a visit, that visit exists.",
    "every_person_has_observation_period": "Everyone is observed at some time, or no study can include them.",
    "condition_concept_is_standard": "A mapped diagnosis has a standard concept.",
    "all_event_concepts_are_standard": "A mapped diagnosis, result, drug or observation is standard.",
    "condition_concept_in_condition_domain": "A mapped diagnosis has a concept of the Condition domain.",
    "measurement_concept_in_measurement_domain": "A mapped result has a concept of the Measurement domain.",
    "drug_concept_in_drug_domain": "A mapped drug exposure has a concept of the Drug domain.",
    "all_type_concepts_are_standard": "The concept that says how a row was obtained is a standard one.",
    "condition_end_after_start": "A diagnosis does not end before it starts.",
    "observation_period_end_after_start": "An observation period does not end before it starts.",
    "visit_end_after_start": "A visit does not end before it starts.",
    "drug_end_not_before_start": "A drug exposure does not end before it starts.",
    "condition_start_after_birth": "A diagnosis does not start in a year before its person was born.",
    "events_within_observation_period": "A diagnosis starts inside each observation period of its person.",
    "drug_era_end_after_start": "A drug era does not end before it starts.",
    "condition_era_end_after_start": "A condition era does not end before it starts.",
    "drug_era_concept_is_ingredient": "A drug era is about an ingredient, not about a product.",
    "eras_do_not_overlap": "Two eras of one person and ingredient share no day.",
    "era_person_fk": "A drug or condition era belongs to someone who is in person.",
    "observation_concept_in_observation_domain": "A mapped observation is of the Observation domain.",
    "procedure_concept_in_procedure_domain": "A mapped procedure has a concept of the Procedure domain.",
    "procedure_person_fk": "A procedure belongs to someone who is in person.",
    "procedure_end_not_before_start": "A procedure does not end before it starts.",
    "every_person_has_provenance": "Every person can be traced to the resource that they came from.",
}
