SELECT coalesce(type, 'all') AS resource_type, coalesce(month, 'all') AS event_month,
    count(*) AS events, count(DISTINCT nullif(patient_id, '')) AS patients
FROM (
    SELECT resource_type AS type, coalesce(strftime(day, '%Y-%m'), 'unknown') AS month, patient_id
    FROM clinical_events
)
GROUP BY CUBE (type, month)
HAVING count(*) > 0
