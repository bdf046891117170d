SELECT table_name, resource_id,
    min(resource_id) OVER entry AS kept_id, count(*) OVER entry AS group_size
FROM clinical_events
WHERE resource_type != 'DiagnosticReport'
    AND patient_id != '' AND code IS NOT NULL AND event_at IS NOT NULL
WINDOW entry AS (PARTITION BY table_name, patient_id, code, event_at)
QUALIFY resource_id != kept_id
