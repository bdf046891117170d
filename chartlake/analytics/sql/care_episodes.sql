WITH marked AS (
    SELECT patient_id, day,
        (day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) <= 30) IS NOT TRUE AS starts
    FROM clinical_events WHERE patient_id != '' AND day IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY patient_id ORDER BY day) AS episode_number
    FROM marked
)
SELECT patient_id, episode_number, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT day) AS active_days, count(*) AS events
FROM numbered
GROUP BY patient_id, episode_number
