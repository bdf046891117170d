WITH RECURSIVE sites AS (
    SELECT l.resource_id AS location_id, p.location_id AS parent_id
    FROM locations l
    LEFT JOIN raw_location p ON p.location_id = split_part(doc ->> '$.partOf.reference', '/', 2)
),
paths AS (
    SELECT location_id AS site_id, location_id, parent_id, [location_id] AS visited FROM sites
    UNION ALL
    SELECT site_id, s.location_id, s.parent_id, list_append(visited, s.location_id)
    FROM paths JOIN sites s ON s.location_id = paths.parent_id
    WHERE NOT list_contains(visited, s.location_id)
),
totals AS (
    SELECT location_id,
        count(resource_id) FILTER (site_id = location_id) AS own_doses,
        count(resource_id) AS total_doses,
        count(DISTINCT nullif(patient_id, '')) AS total_patients
    FROM paths
    LEFT JOIN immunizations ON site_id = split_part(doc ->> '$.location.reference', '/', 2)
    GROUP BY location_id
)
SELECT t.location_id, p.location_id AS root_id, (len(visited) - 1)::INTEGER AS depth,
    own_doses, total_doses, total_patients
FROM totals t LEFT JOIN paths p ON p.site_id = t.location_id AND p.parent_id IS NULL
