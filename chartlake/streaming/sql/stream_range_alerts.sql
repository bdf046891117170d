SELECT message_id, resource_id AS observation_id, sent_at, code, value,
    CASE
        WHEN value < low AND NOT isnan(low) THEN 'too_low'
        WHEN value > high AND NOT isnan(high) THEN 'too_high'
    END AS problem
FROM messages m JOIN clinical_ranges r USING (code)
WHERE resource_type = 'Observation' AND change_type = 'upsert'
    AND (r.unit IS NULL OR m.unit = r.unit) AND problem IS NOT NULL
