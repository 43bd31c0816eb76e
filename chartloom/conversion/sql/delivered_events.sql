-- Encounters and facts with the members that every type has in some place.
-- uses: delivered, links
WITH layout(resource_type, type_order, patient, visit, coded, status, denied, starts, fallback, ends) AS (
    VALUES
        ('Encounter', 0, 'subject', NULL, 'none', 'status', ['cancelled', 'planned'],
            'period.start', 'none', 'period.end'),
        ('Condition', 1, 'subject', NULL, 'code', 'verificationStatus.coding[0].code', ['refuted'],
            'onsetDateTime', 'recordedDate', 'abatementDateTime'),
        ('Observation', 2, 'subject', 'encounter', 'code', 'status', ['cancelled'],
            'effectiveDateTime', 'issued', 'none'),
        ('MedicationRequest', 3, 'subject', 'encounter', 'medicationCodeableConcept', 'status',
            ['draft', 'cancelled'], 'authoredOn', 'none', 'none'),
        ('Procedure', 4, 'subject', 'encounter', 'code', 'status', ['not-done', 'stopped'],
            'performedPeriod.start', 'performedDateTime', 'performedPeriod.end'),
        ('Immunization', 5, 'patient', 'encounter', 'vaccineCode', 'status', ['not-done'],
            'occurrenceDateTime', 'none', 'none'),
        ('MedicationAdministration', 6, 'subject', 'encounter', 'medicationCodeableConcept', 'status',
            ['not-done', 'cancelled'], 'effectiveDateTime', 'effectivePeriod.start', 'none'),
        ('AllergyIntolerance', 7, 'patient', NULL, 'code', 'verificationStatus.coding[0].code', ['refuted'],
            'recordedDate', 'onsetDateTime', 'none'),
        ('Device', 8, 'patient', NULL, 'type', 'status', [], 'manufactureDate', 'none', 'none')
), picked AS (
    SELECT
        delivered.*,
        type_order,
        patient,
        CASE WHEN resource_type = 'MedicationAdministration' AND list_count(doc ->> '$.context.*') > 0
            THEN 'context' ELSE visit END AS visit_field,
        doc ->> ('$.' || coded || '.coding[0].system') AS code_system,
        doc ->> ('$.' || coded || '.coding[0].code') AS source_value,
        list_contains(denied || ['entered-in-error'], doc ->> ('$.' || status)) AS is_excluded,
        left(coalesce(nullif(doc ->> ('$.' || starts), ''), nullif(doc ->> ('$.' || fallback), '')), 10)
            AS start_text,
        left(nullif(doc ->> ('$.' || ends), ''), 10) AS end_text,
        TRY_CAST(start_text AS DATE) AS start_date,
        TRY_CAST(end_text AS DATE) AS end_date
    FROM delivered JOIN layout USING (resource_type)
)
SELECT
    picked.*,
    who.ref_key AS patient_key,
    during.ref_key AS visit_key,
    CASE
        WHEN is_excluded THEN 'excluded_status'
        WHEN start_text IS NULL THEN 'no_date'
        WHEN start_date::VARCHAR IS DISTINCT FROM start_text OR end_date::VARCHAR IS DISTINCT FROM end_text
            THEN 'invalid_date'
    END AS fault
FROM picked
LEFT JOIN links AS who ON (who.file_path, who.pos) = (picked.file_path, picked.pos) AND who.field = patient
LEFT JOIN links AS during
    ON (during.file_path, during.pos) = (picked.file_path, picked.pos) AND during.field = visit_field
