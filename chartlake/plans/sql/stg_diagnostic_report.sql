SELECT resource_id AS diagnostic_report_id, patient_reference, code,
    doc ->> 'status' AS status, event_at AS effective_at, resource
FROM reports
