SELECT resource_type, resource_id, line_id, file_name, patient_reference
FROM accepted
