SELECT table_name, strftime(day, '%Y-%m') AS event_month,
    count(*) AS events,
    count(*) FILTER (delay < 0) AS recorded_before_event,
    count(*) FILTER (delay BETWEEN 0 AND 1) AS within_a_day,
    count(*) FILTER (delay BETWEEN 0 AND 7) AS within_a_week,
    count(*) FILTER (delay BETWEEN 0 AND 30) AS within_a_month,
    max(delay) AS longest_delay_days
FROM (SELECT *, (timezone('UTC', updated_at)::DATE - day)::INTEGER AS delay FROM clinical_events)
WHERE delay IS NOT NULL
GROUP BY 1, 2
