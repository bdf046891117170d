SELECT day AS measured_day,
    count(*) FILTER (sent_at <= event_at + INTERVAL 24 HOUR) AS on_time,
    count(*) FILTER (sent_at > event_at + INTERVAL 24 HOUR) AS late,
    count(DISTINCT nullif(patient_id, '')) AS patients
FROM usable_messages
WHERE change_type = 'upsert' AND resource_version = 1 AND is_vital_sign AND day IS NOT NULL
GROUP BY day
