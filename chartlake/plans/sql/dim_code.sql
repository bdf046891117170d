WITH lists AS (
    SELECT table_name, resource_id,
        if(resource_type = 'Immunization', doc -> '$.vaccineCode.coding[*]',
            doc -> '$.code.coding[*]') AS codings
    FROM clinical_events
),
uses AS (
    SELECT table_name, resource_id, place, coalesce(coding ->> 'system', '') AS code_system,
        coding ->> 'code' AS code, nullif(coding ->> 'display', '') AS spelling,
        count(*) OVER (PARTITION BY code_system, code, spelling) AS spelling_uses
    FROM lists, unnest(codings) WITH ORDINALITY AS listed (coding, place)
    WHERE code IS NOT NULL
)
SELECT code_system, code,
    any_value(spelling ORDER BY spelling_uses DESC, spelling) AS display,
    count(DISTINCT spelling) AS display_variants,
    count(DISTINCT (table_name, resource_id)) AS resources,
    count(*) FILTER (place = 1) AS first_coding_resources
FROM uses
GROUP BY code_system, code
