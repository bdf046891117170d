SELECT patient_id, resource
FROM raw_patient WHERE patient_id = '7e57bed5-0a11-4c0d-9e55-0b5e7fa11b0c'
