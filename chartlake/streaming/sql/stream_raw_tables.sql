SELECT resource_type, resource_id, resource_version, message_id, patient_reference, resource
FROM fed
