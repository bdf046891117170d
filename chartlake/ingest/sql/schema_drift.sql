WITH members AS (
    SELECT resource_type, origin,
        unnest(json_keys(doc)) AS member, unnest(json_type(doc, '$.*')) AS type
    FROM (FROM stored UNION ALL BY NAME FROM exported)
)
SELECT resource_type, member,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_kind,
    count(*) FILTER (origin != 'export') AS stored_count,
    count(*) FILTER (origin = 'export') AS export_count,
    CASE WHEN stored_count = 0 THEN 'new' WHEN export_count = 0 THEN 'gone' ELSE 'kept' END AS drift
FROM members
GROUP BY 1, 2, 3
