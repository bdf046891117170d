SELECT table_name, resource_id,
    CASE
        WHEN s.origin IS NULL THEN 'added'
        WHEN a.origin IS NULL THEN 'removed'
        WHEN regexp_replace(s.doc, '(\d)\.0([],}])', '\1\2', 'g')
            IS DISTINCT FROM regexp_replace(a.doc, '(\d)\.0([],}])', '\1\2', 'g') THEN 'changed'
    END AS change,
    a.line_id
FROM stored s FULL JOIN accepted a USING (table_name, resource_id)
WHERE change IS NOT NULL
