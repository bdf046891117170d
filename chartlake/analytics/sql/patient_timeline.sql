SELECT resource_type, resource_id, patient_id, row_number() OVER timeline AS event_number,
    event_at, code, (day - lag(day) OVER timeline)::INTEGER AS days_since_previous
FROM clinical_events WHERE patient_id != ''
WINDOW timeline AS (
    PARTITION BY patient_id ORDER BY event_at NULLS LAST, resource_type, resource_id
)
