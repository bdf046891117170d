SELECT set_name, patient_id,
    count(DISTINCT resource_id) AS observations, count(DISTINCT code) AS distinct_codes,
    min(event_at) AS first_at, max(event_at) AS last_at
FROM observations JOIN value_sets USING (code)
WHERE patient_id != ''
GROUP BY set_name, patient_id
