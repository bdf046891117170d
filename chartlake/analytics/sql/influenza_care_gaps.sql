SELECT patient_id,
    max(e.event_at) FILTER (e.is_influenza) AS last_influenza_at,
    max(e.event_at) FILTER (e.is_vital_sign) AS last_vital_sign_at
FROM patients p LEFT JOIN clinical_events e USING (patient_id)
WHERE deceased_at IS NULL AND (p.doc ->> 'deceasedBoolean') IS DISTINCT FROM 'true'
GROUP BY patient_id
HAVING (last_influenza_at >= TIMESTAMPTZ '2024-07-01T00:00:00Z') IS NOT TRUE
