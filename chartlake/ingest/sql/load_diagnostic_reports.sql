SELECT resource_id AS diagnostic_report_id, patient_reference, code, resource
FROM accepted WHERE resource_type = 'DiagnosticReport'
