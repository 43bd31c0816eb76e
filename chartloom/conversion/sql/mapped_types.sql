SELECT unnest([
    'Patient', 'Organization', 'Practitioner', 'Encounter', 'Condition', 'Observation', 'MedicationRequest',
    'Procedure', 'Immunization', 'MedicationAdministration', 'AllergyIntolerance', 'Device'
]) AS resource_type
