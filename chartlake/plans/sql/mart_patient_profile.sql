SELECT patient_id, gender, birth_date, deceased_at, family_name, given_name,
    count(*) FILTER (e.resource_type = 'Immunization') AS immunization_count,
    count(*) FILTER (e.is_vital_sign) AS vital_sign_observation_count
FROM patients LEFT JOIN clinical_events e USING (patient_id)
GROUP BY ALL
