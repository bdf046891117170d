SELECT resource_id AS immunization_id, patient_reference, resource
FROM accepted WHERE resource_type = 'Immunization'
