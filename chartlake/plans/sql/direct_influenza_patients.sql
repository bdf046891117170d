SELECT patient_id,
    row_number() OVER (ORDER BY patient_id) AS list_number, count(*) OVER () AS cohort_size
FROM exported WHERE is_influenza AND patient_id IS NOT NULL
GROUP BY patient_id
