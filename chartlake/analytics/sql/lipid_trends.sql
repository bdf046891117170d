SELECT patient_id, code, count(*) AS readings, min(day) AS first_day, max(day) AS last_day,
    first(value ORDER BY event_at DESC, resource_id) AS last_value,
    regr_slope(value, day - DATE '1970-01-01') * 365.25 AS change_per_year
FROM observations
WHERE is_cholesterol AND patient_id != '' AND day IS NOT NULL AND value > 0 AND unit = 'mg/dL'
GROUP BY patient_id, code
HAVING first_day < last_day
