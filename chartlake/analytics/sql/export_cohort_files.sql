WITH extracted AS (
    SELECT * FROM stored
    WHERE patient_id IN (SELECT patient_id FROM raw_patient)
        AND patient_id IN (SELECT patient_id FROM immunizations WHERE is_influenza)
)
SELECT resource_type, count(resource_id) AS resources, count(DISTINCT patient_id) AS patients
FROM clinical_types LEFT JOIN extracted USING (resource_type)
GROUP BY resource_type
