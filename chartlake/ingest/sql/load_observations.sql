SELECT resource_id AS observation_id, patient_reference, category, code, resource
FROM accepted WHERE resource_type = 'Observation'
