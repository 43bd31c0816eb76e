-- uses: inclusion_masks
SELECT person_id AS subject_id, event_id, start_date AS cohort_start_date, op_end_date AS cohort_end_date
FROM inclusion_masks
WHERE rule_mask = 7
QUALIFY event_id = min(event_id) OVER (PARTITION BY person_id)
