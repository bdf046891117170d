SELECT split_part(doc ->> '$.encounter.reference', '/', 2) AS encounter_id,
    min(nullif(patient_id, '')) AS patient_id,
    min(event_at) AS started_at,
    max(event_at) AS ended_at,
    count(*) FILTER (resource_type = 'Observation') AS observations,
    count(*) FILTER (resource_type = 'DiagnosticReport') AS reports,
    count(*) FILTER (is_vital_sign) AS vital_signs,
    bool_or(is_cholesterol) AS has_cholesterol_result
FROM clinical_events WHERE resource_type != 'Immunization' AND encounter_id != ''
GROUP BY encounter_id
