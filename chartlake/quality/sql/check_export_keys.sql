WITH keys AS (SELECT model, resource_id, count(*) AS copies FROM exported GROUP BY ALL),
results AS (
    SELECT model, key_column AS column_name,
        coalesce(sum(copies) FILTER (resource_id IS NULL), 0)::BIGINT AS not_null,
        count(resource_id) FILTER (copies > 1) AS "unique"
    FROM clinical_types LEFT JOIN keys USING (model)
    GROUP BY ALL
)
SELECT model, test, column_name, failures, failures = 0 AS passed
FROM results UNPIVOT (failures FOR test IN (not_null, "unique"))
