SELECT patient_id, gender, birth_date, deceased_at, family_name, given_name, resource
FROM patients
