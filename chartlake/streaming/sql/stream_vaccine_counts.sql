SELECT coalesce(nullif(display, ''), nullif(code, ''), 'Unknown') AS vaccine_name,
    count(*) AS administrations, count(DISTINCT nullif(patient_id, '')) AS patients
FROM fed WHERE resource_type = 'Immunization'
GROUP BY vaccine_name
