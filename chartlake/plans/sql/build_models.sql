WITH sizes AS (
    SELECT table_name, model, count(resource_id) AS row_count
    FROM clinical_types LEFT JOIN stored USING (table_name)
    GROUP BY ALL
)
SELECT table_name AS model, 'raw' AS layer, row_count FROM sizes
UNION ALL SELECT model, 'staging', row_count FROM sizes
UNION ALL SELECT 'mart_immunization_stats', 'marts', 1
UNION ALL SELECT 'mart_vital_signs_per_patient', 'marts', 1
UNION ALL SELECT 'mart_patient_profile', 'marts', count(*) FROM raw_patient
UNION ALL
SELECT 'mart_recent_cholesterol_report_per_patient', 'marts', count(DISTINCT patient_id)
FROM backed_reports
