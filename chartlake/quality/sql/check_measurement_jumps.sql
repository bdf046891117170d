SELECT resource_id AS observation_id, patient_id, code, unit, event_at AS effective_at, value,
    lag(resource_id) OVER series AS previous_id, lag(value) OVER series AS previous_value
FROM observations
WHERE patient_id != '' AND code IS NOT NULL AND event_at IS NOT NULL AND value > 0
WINDOW series AS (PARTITION BY patient_id, code, unit ORDER BY event_at, resource_id)
QUALIFY value >= 5 * previous_value OR previous_value >= 5 * value
