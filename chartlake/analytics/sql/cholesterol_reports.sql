SELECT diagnostic_report_id, patient_id, effective_at, matching_observations, recency
FROM backed_reports
