WITH links AS (
    SELECT DISTINCT resource_id AS diagnostic_report_id, patient_id, day,
        split_part(result ->> 'reference', '/', 2) AS observation_id
    FROM reports, unnest(doc -> '$.result[*]') AS listed (result)
    WHERE observation_id IS NOT NULL
)
SELECT diagnostic_report_id, observation_id, o.resource_id IS NOT NULL AS found, o.code,
    o.patient_id = l.patient_id AS same_patient, o.day = l.day AS same_day
FROM links l LEFT JOIN observations o ON o.resource_id = observation_id
