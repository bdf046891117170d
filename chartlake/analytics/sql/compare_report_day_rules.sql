WITH by_utc_day AS (
    SELECT patient_id, diagnostic_report_id AS utc_report_id FROM backed_reports WHERE recency = 1
),
by_written_day AS (
    SELECT patient_id,
        first(r.resource_id ORDER BY r.time_text DESC, r.resource_id) AS written_report_id
    FROM reports r JOIN observations o USING (patient_id)
    WHERE o.is_cholesterol AND r.time_text != '' AND o.time_text != ''
        AND split_part(r.time_text, 'T', 1) = split_part(o.time_text, 'T', 1)
    GROUP BY patient_id
)
SELECT * FROM by_utc_day FULL JOIN by_written_day USING (patient_id)
WHERE utc_report_id IS DISTINCT FROM written_report_id
