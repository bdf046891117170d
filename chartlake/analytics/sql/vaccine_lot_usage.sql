SELECT code AS cvx_code, doc ->> 'lotNumber' AS lot_number,
    count(*) AS doses,
    count(DISTINCT nullif(patient_id, '')) AS patients,
    count(DISTINCT nullif(split_part(doc ->> '$.location.reference', '/', 2), '')) AS sites,
    min(event_at) AS first_at, max(event_at) AS last_at
FROM immunizations
WHERE lot_number != '' AND ((doc ->> 'status') IN ('not-done', 'entered-in-error')) IS NOT TRUE
GROUP BY 1, 2
