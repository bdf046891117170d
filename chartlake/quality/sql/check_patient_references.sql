SELECT table_name, patient_reference,
    CASE
        WHEN patient_id = '' THEN 'no_patient_id'
        WHEN split_part(patient_reference, '/', 1) != 'Patient' THEN 'wrong_type'
        WHEN patient_id NOT IN (SELECT patient_id FROM raw_patient) THEN 'unknown_patient'
        WHEN patient_reference LIKE '%/%/%' THEN 'extra_path'
    END AS problem,
    count(*) AS row_count, min(resource_id) AS first_resource_id
FROM clinical_events
GROUP BY 1, 2, 3
HAVING problem IS NOT NULL
