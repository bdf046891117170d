SELECT patient_id, code, resource_id AS observation_id, event_at AS effective_at, value, unit,
    count(*) OVER (PARTITION BY patient_id, code) AS readings
FROM observations
WHERE is_vital_sign AND patient_id != ''
    AND code IS NOT NULL AND event_at IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, code ORDER BY event_at DESC, resource_id) = 1
