SELECT resource_id AS immunization_id, patient_reference, doc ->> 'status' AS status,
    event_at AS occurrence_at, doc ->> '$.vaccineCode.coding[0].system' AS cvx_system,
    code AS cvx_code, display AS vaccine_display, resource
FROM immunizations
