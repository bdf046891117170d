WITH vaccines AS (
    SELECT coalesce(nullif(display, ''), nullif(code, ''), 'Unknown') AS name, count(*) AS doses,
        row_number() OVER (ORDER BY count(*) DESC, name) AS place
    FROM exported WHERE resource_type = 'Immunization' GROUP BY name
),
per_patient AS (
    SELECT patient_id,
        count(*) FILTER (resource_type = 'Immunization') AS doses,
        count(*) FILTER (is_vital_sign) AS signs,
        bool_or(is_influenza)::INTEGER AS influenza
    FROM exported WHERE patient_id IS NOT NULL
    GROUP BY patient_id HAVING bool_or(resource_type = 'Patient')
),
latest_reports AS (
    SELECT patient_id, first(r.resource_id ORDER BY r.time_text DESC, r.line_id) AS report_id
    FROM exported r JOIN exported o USING (patient_id)
    WHERE r.resource_type = 'DiagnosticReport' AND o.is_cholesterol
        AND r.time_text != '' AND o.time_text != ''
        AND split_part(r.time_text, 'T', 1) = split_part(o.time_text, 'T', 1)
    GROUP BY patient_id
),
first_patient AS (FROM per_patient ORDER BY patient_id LIMIT 1),
answers (question, item, label, amount) AS (
    SELECT 1, 'patients', NULL, count(DISTINCT patient_id) FROM exported WHERE is_influenza
    UNION ALL SELECT 2, place::VARCHAR, name, doses FROM vaccines WHERE place <= 5
    UNION ALL
    SELECT 3, 'average', NULL, printf('%.2f', coalesce(sum(signs) / count(*), 0))::DECIMAL(20, 2)
    FROM per_patient
    UNION ALL SELECT 4, patient_id, report_id, NULL FROM latest_reports
    UNION ALL SELECT 5, 'immunizations', patient_id, doses FROM first_patient
    UNION ALL SELECT 5, 'vital_signs', patient_id, signs FROM first_patient
    UNION ALL SELECT 5, 'influenza', patient_id, influenza FROM first_patient
)
SELECT * REPLACE (amount::DECIMAL(20, 2) AS amount) FROM answers
