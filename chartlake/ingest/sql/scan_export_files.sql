SELECT file_name,
    CASE
        WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        ELSE 'object'
    END AS line_kind,
    coalesce(doc ->> 'resourceType', '') AS resource_type,
    count(*) AS line_count,
    count(DISTINCT nullif(resource_id, '')) AS distinct_ids,
    max(strlen(line)) AS longest_line
FROM lines
GROUP BY 1, 2, 3
