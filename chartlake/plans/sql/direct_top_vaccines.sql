SELECT row_number() OVER (ORDER BY administrations DESC, vaccine_name)::INTEGER AS vaccine_rank, *
FROM (
    SELECT coalesce(nullif(display, ''), nullif(code, ''), 'Unknown') AS vaccine_name,
        count(*) AS administrations
    FROM exported WHERE resource_type = 'Immunization' GROUP BY vaccine_name
)
QUALIFY vaccine_rank <= 5
