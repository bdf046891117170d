WITH expected AS (
    SELECT unnest(['stopped', 'restarted']) AS phase, table_name, load_order FROM clinical_types
),
contents AS (
    SELECT table_name, resource_id, false AS is_new FROM stored
    UNION ALL
    SELECT table_name, resource_id, true FROM accepted
)
SELECT phase, e.table_name,
    count(resource_id) AS row_count,
    min(resource_id) AS smallest_id,
    max(resource_id) AS largest_id
FROM expected e
LEFT JOIN contents c
    ON c.table_name = e.table_name AND is_new = (phase = 'restarted' OR load_order <= 2)
GROUP BY phase, e.table_name
