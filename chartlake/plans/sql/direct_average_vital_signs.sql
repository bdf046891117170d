SELECT count(*) AS patient_count, coalesce(sum(signs), 0)::BIGINT AS vital_signs,
    coalesce(sum(signs) / count(*), 0) AS average, printf('%.2f', average) AS average_text
FROM (
    SELECT count(*) FILTER (is_vital_sign) AS signs
    FROM exported WHERE patient_id IS NOT NULL
    GROUP BY patient_id HAVING bool_or(resource_type = 'Patient')
)
