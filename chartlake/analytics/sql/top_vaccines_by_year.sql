SELECT dose_year,
    row_number() OVER (
        PARTITION BY dose_year ORDER BY administrations DESC, vaccine_name NULLS LAST
    )::INTEGER AS vaccine_rank,
    vaccine_name, administrations,
    administrations / sum(administrations) OVER (PARTITION BY dose_year) AS share
FROM (
    SELECT year(day)::INTEGER AS dose_year, coalesce(display, code) AS vaccine_name,
        count(*) AS administrations
    FROM immunizations WHERE day IS NOT NULL GROUP BY ALL
)
QUALIFY vaccine_rank <= 5
