WITH RECURSIVE held AS (
    SELECT patient_id, identifier ->> 'system' AS issuer, identifier ->> 'value' AS number
    FROM patients, unnest(doc -> '$.identifier[*]') AS listed (identifier)
    WHERE issuer != '' AND number != ''
),
reached AS (
    SELECT patient_id, patient_id AS other_id FROM raw_patient
    UNION
    SELECT reached.patient_id, b.patient_id
    FROM reached JOIN held a ON a.patient_id = other_id JOIN held b USING (issuer, number)
)
SELECT patient_id, min(other_id) AS person_id, count(*) AS records
FROM reached GROUP BY patient_id
