-- uses: date_bounds, completeness_rates, events_before_birth
WITH counts(check_name, field, category, violating, total, tolerance_pct) AS (
    SELECT 'plausibleValueLow', field, 'plausibility', below_1850, total, 1 FROM date_bounds
    UNION ALL SELECT 'plausibleValueHigh', field, 'plausibility', above_ceiling, total, 1 FROM date_bounds
    UNION ALL SELECT
        'plausibleAfterBirth', name, 'plausibility',
        (SELECT count(*) FROM events_before_birth WHERE cdm_table = name),
        (SELECT count(*) FROM all_events WHERE cdm_table = name), 1
    FROM (SELECT unnest(['visit_occurrence', 'condition_occurrence', 'drug_exposure', 'measurement']) AS name)
    UNION ALL SELECT check_name, field, 'completeness', violating, total,
        if(check_name LIKE '%Person%', 95, 5)
    FROM completeness_rates
)
SELECT
    * EXCLUDE (tolerance_pct),
    100.0 * violating / greatest(total, 1) AS pct,
    tolerance_pct,
    100 * violating > tolerance_pct * total AS failed
FROM counts
