SELECT i.resource_id AS immunization_id, i.patient_id, i.event_at AS occurrence_at,
    year(i.day - INTERVAL 6 MONTH)::INTEGER AS season,
    CASE WHEN i.day >= birth_date
        THEN (strftime(i.day, '%Y%m%d')::INTEGER - strftime(birth_date, '%Y%m%d')::INTEGER) // 10000
    END AS age_years,
    i.doc ->> 'status' AS status, i.code AS cvx_code, coalesce(i.display, i.code) AS vaccine_name,
    i.is_influenza, i.doc ->> 'lotNumber' AS lot_number,
    nullif(split_part(i.doc ->> '$.location.reference', '/', 2), '') AS location_id,
    l.doc ->> 'name' AS site_name, l.doc ->> '$.managingOrganization.display' AS organization
FROM immunizations i
LEFT JOIN patients p ON p.patient_id = i.patient_id
LEFT JOIN locations l ON l.resource_id = split_part(i.doc ->> '$.location.reference', '/', 2)
