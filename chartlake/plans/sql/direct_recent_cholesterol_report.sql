SELECT DISTINCT ON (patient_id)
    patient_id, r.resource_id AS report_id, r.time_text AS effective, r.code
FROM exported r JOIN exported o USING (patient_id)
WHERE r.resource_type = 'DiagnosticReport' AND o.is_cholesterol
    AND r.time_text != '' AND o.time_text != ''
    AND split_part(r.time_text, 'T', 1) = split_part(o.time_text, 'T', 1)
ORDER BY patient_id, r.time_text DESC, r.line_id
