SELECT resource_id AS patient_id, resource
FROM accepted WHERE resource_type = 'Patient'
