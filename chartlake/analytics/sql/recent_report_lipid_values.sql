WITH last_values AS (
    SELECT patient_id, day, code, first(value ORDER BY event_at DESC, resource_id) AS value
    FROM observations WHERE value IS NOT NULL AND unit = 'mg/dL'
    GROUP BY patient_id, day, code
)
SELECT patient_id, diagnostic_report_id, day AS report_day,
    max(value) FILTER (v.code = '2093-3') AS total_cholesterol,
    max(value) FILTER (v.code = '2089-1') AS ldl,
    max(value) FILTER (v.code = '2571-8') AS triglycerides
FROM backed_reports LEFT JOIN last_values v USING (patient_id, day)
WHERE recency = 1
GROUP BY ALL
