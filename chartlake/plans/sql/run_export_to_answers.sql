WITH vaccines AS (
    SELECT coalesce(display, code) AS name, count(*) AS doses,
        row_number() OVER (ORDER BY count(*) DESC, name NULLS LAST) AS place
    FROM accepted WHERE resource_type = 'Immunization' GROUP BY name
),
vital_signs AS (
    SELECT count(*) AS signs, count(DISTINCT patient_id) AS measured
    FROM accepted WHERE is_vital_sign
),
latest_reports AS (
    SELECT patient_id, first(r.resource_id ORDER BY r.event_at DESC, r.resource_id) AS report_id
    FROM accepted r JOIN accepted o USING (patient_id, day)
    WHERE r.resource_type = 'DiagnosticReport' AND o.is_cholesterol
    GROUP BY patient_id
),
first_patient AS (
    SELECT patient_id,
        count(*) FILTER (resource_type = 'Immunization') AS doses,
        count(*) FILTER (is_vital_sign) AS signs
    FROM accepted
    WHERE patient_id = (SELECT min(resource_id) FROM accepted WHERE resource_type = 'Patient')
    GROUP BY patient_id
),
answers (question, item, label, amount) AS (
    SELECT 1, 'patients', NULL, count(DISTINCT patient_id) FROM accepted WHERE is_influenza
    UNION ALL SELECT 2, place::VARCHAR, name, doses FROM vaccines WHERE place <= 5
    UNION ALL
    SELECT 3, 'average', NULL, (200 * signs + measured) // nullif(2 * measured, 0) * 0.01
    FROM vital_signs
    UNION ALL SELECT 4, patient_id, report_id, NULL FROM latest_reports
    UNION ALL SELECT 5, 'immunizations', patient_id, doses FROM first_patient
    UNION ALL SELECT 5, 'vital_signs', patient_id, signs FROM first_patient
)
SELECT * REPLACE (amount::DECIMAL(20, 2) AS amount) FROM answers
