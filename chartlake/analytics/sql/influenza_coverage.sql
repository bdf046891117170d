WITH doses AS (
    SELECT DISTINCT patient_id, year(day - INTERVAL 6 MONTH)::INTEGER AS season
    FROM immunizations WHERE is_influenza AND day IS NOT NULL
),
eligible AS (
    SELECT patient_id, season,
        season - year(birth_date) - (strftime(birth_date, '%m-%d') > '07-01')::INTEGER AS age
    FROM patients JOIN (SELECT DISTINCT season FROM doses)
        ON birth_date <= make_date(season, 7, 1)
    WHERE deceased_at IS NULL OR timezone('UTC', deceased_at) >= make_date(season, 7, 1)
)
SELECT season,
    CASE WHEN age >= 65 THEN '65+' WHEN age >= 18 THEN '18-64' ELSE '0-17' END AS age_band,
    count(*) AS patients, count(doses.season) AS vaccinated,
    count(doses.season) / count(*) AS coverage
FROM eligible LEFT JOIN doses USING (patient_id, season)
GROUP BY 1, 2
