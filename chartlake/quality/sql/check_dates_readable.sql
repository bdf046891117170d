WITH times AS (
    SELECT table_name, resource_id,
        CASE resource_type
            WHEN 'Patient' THEN 'birthDate'
            WHEN 'Immunization' THEN 'occurrenceDateTime'
            ELSE 'effectiveDateTime'
        END AS field,
        time_text AS value, event_at AS instant
    FROM stored
    UNION ALL
    SELECT table_name, resource_id, 'deceasedDateTime', end_text, end_at FROM patients
)
SELECT table_name, resource_id, field, value,
    if(instant IS NULL, 'unreadable', 'partial') AS problem
FROM times WHERE value IS NOT NULL AND (instant IS NULL OR length(value) < 10)
