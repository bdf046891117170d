WITH sites AS (SELECT resource_id AS location_id, true AS is_stored, doc FROM locations),
named AS (
    SELECT DISTINCT split_part(doc ->> '$.location.reference', '/', 2) AS location_id
    FROM immunizations WHERE split_part(doc ->> '$.location.reference', '/', 2) != ''
)
SELECT location_id, coalesce(is_stored, false) AS is_stored,
    doc ->> '$.name' AS location_name, doc ->> '$.status' AS status,
    doc ->> '$.address.city' AS city, doc ->> '$.address.state' AS state,
    doc ->> '$.managingOrganization.display' AS organization,
    CASE WHEN json_type(doc, '$.position.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.position.longitude')::DOUBLE END AS longitude,
    CASE WHEN json_type(doc, '$.position.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.position.latitude')::DOUBLE END AS latitude,
    CASE WHEN (doc ->> '$.partOf.reference') IS NOT NULL
        THEN split_part(doc ->> '$.partOf.reference', '/', 2) END AS parent_id
FROM sites FULL JOIN named USING (location_id)
