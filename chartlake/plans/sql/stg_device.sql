SELECT resource_id AS device_id, patient_id, doc ->> '$.type.coding[0].code' AS type_code,
    doc ->> 'status' AS status, doc ->> 'lotNumber' AS lot_number,
    doc ->> 'serialNumber' AS serial_number, event_at AS manufactured_at, end_at AS expires_at
FROM lines WHERE resource_type = 'Device' AND resource_id != ''
QUALIFY line_id = min(line_id) OVER (PARTITION BY resource_id)
