SELECT resource_id AS immunization_id, patient_id, code AS cvx_code, event_at AS occurrence_at,
    row_number() OVER series AS dose_number,
    (day - lag(day) OVER series)::INTEGER AS days_since_previous,
    count(*) OVER (PARTITION BY patient_id, code) AS total_doses
FROM immunizations WHERE patient_id != '' AND code IS NOT NULL AND event_at IS NOT NULL
WINDOW series AS (PARTITION BY patient_id, code ORDER BY event_at, resource_id)
