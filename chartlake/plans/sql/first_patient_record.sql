WITH profile AS (
    SELECT patient_id, gender, birth_date,
        strftime(timezone('UTC', deceased_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS deceased_at,
        family_name, given_name,
        count(*) FILTER (e.resource_type = 'Immunization') AS immunization_count,
        count(*) FILTER (e.is_vital_sign) AS vital_sign_observation_count
    FROM patients LEFT JOIN clinical_events e USING (patient_id)
    GROUP BY ALL
)
SELECT patient_id, immunization_count, vital_sign_observation_count,
    to_json(profile)::VARCHAR AS record
FROM profile WHERE patient_id = (SELECT min(patient_id) FROM raw_patient)
