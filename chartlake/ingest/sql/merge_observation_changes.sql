SELECT resource_id AS observation_id, patient_reference, category, code, resource
FROM stored_after_feed WHERE resource_type = 'Observation'
