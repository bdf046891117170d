SELECT patient_id, diagnostic_report_id, effective_at, code, resource
FROM backed_reports WHERE recency = 1
