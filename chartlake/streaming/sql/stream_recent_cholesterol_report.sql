SELECT DISTINCT ON (patient_id)
    patient_id, r.resource_id AS diagnostic_report_id, r.event_at AS effective_at, r.code
FROM fed r JOIN fed o USING (patient_id, day)
WHERE r.resource_type = 'DiagnosticReport' AND o.is_cholesterol
ORDER BY patient_id, r.event_at DESC, r.resource_id
