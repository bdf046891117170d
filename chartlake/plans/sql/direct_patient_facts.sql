WITH per_patient AS (
    SELECT patient_id,
        arg_min(doc, line_id) FILTER (resource_type = 'Patient') AS person,
        count(*) FILTER (resource_type = 'Immunization') AS doses,
        count(*) FILTER (is_vital_sign) AS signs,
        if(bool_or(is_influenza), 'received', 'did not receive') AS verb
    FROM exported WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
SELECT patient_id,
    coalesce(person ->> '$.name[0].given[0]', 'N/A') || ' '
        || coalesce(person ->> '$.name[0].family', 'N/A') AS full_name,
    coalesce(person ->> 'gender', 'N/A') AS gender,
    coalesce(person ->> 'birthDate', 'N/A') AS birth_date,
    format('This patient has {} immunization(s) recorded and {} the influenza vaccine.',
        doses, verb) AS fact_1,
    format('This patient has {} vital sign observation(s) recorded in the dataset.',
        signs) AS fact_2
FROM per_patient WHERE person IS NOT NULL
