SELECT resource_id AS observation_id, patient_reference, category, code,
    doc ->> 'status' AS status, event_at AS effective_at, resource
FROM observations
